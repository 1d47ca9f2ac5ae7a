"""Small test corpora and pure-Python reference implementations for the operators.

All texts are synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id ids key size shard slot bucket block task kept keep_id component_id n_tokens score number "
    "lang_pred start length offset content digest count point carried result spans decoded"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


# Nulls, empty and blank texts, a duplicate row, duplicate texts, extreme IDs and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "The same row twice, and long enough to be taken for a passage."),
    (4, "The same row twice, and long enough to be taken for a passage."),
    (-(2**63), "THE SAME ROW twice, and long enough to be taken for a passage."),
    (2**63 - 1, "It's 42 İstanbul ΟΔΟΣ 日本語 🙂<|endoftext|>\0"),
    (None, "A row without an id."),
    (None, None),
    (5, random_text(0, 60_000)),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, plus columns whose names the operators use."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
