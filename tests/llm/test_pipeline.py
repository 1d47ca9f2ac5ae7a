"""Tests that each pipeline stage removes its injected bad records and preserves clean documents."""

import pickle
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring
from pyspark.sql import udf

import corpus_pipeline
from slipgauge import Warehouse
from slipgauge.llm.inputs import read_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_documents, sorted_rows

# Simulates unpickling UDFs on an executor that cannot import slipgauge. Broadcasts are not loaded.
LOAD_FUNCTIONS = """
import pickle, sys, pyspark.core.broadcast
pyspark.core.broadcast._from_id = str
sys.modules["slipgauge"] = None
for function in pickle.load(sys.stdin.buffer):
    pickle.loads(function)
"""


def write_documents(directory, rows: list[tuple]) -> None:
    """Write (doc_id, text, lang) rows to Parquet with the full corpus schema and extra columns."""
    columns = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    extra_columns = dict.fromkeys(
        ["source", "meta.url", "kept_id", *CONFLICTING_COLUMN_NAMES], pa.string()
    )
    columns |= {"n_chars": pa.int64(), **extra_columns}
    records = [dict(zip(columns, (*row, len(row[1] or "")))) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(columns)),
        directory / "documents.parquet",
    )


@pytest.fixture
def shipped(monkeypatch) -> list[bytes]:
    """Capture the pickled UDFs sent to executors during the test."""
    pickled_udfs = []
    original_wrap = udf._wrap_function

    def capture_udf(context, function, *args):
        pickled_udfs.append(cloudpickle.dumps(function))
        return original_wrap(context, function, *args)

    monkeypatch.setattr(udf, "_wrap_function", capture_udf)
    return pickled_udfs


def test_bad_records_are_removed_at_expected_stage(
    spark, sample_texts, tmp_path, shipped, monkeypatch
):
    words = list(dict.fromkeys(" ".join(sample_texts.values()).lower().split()))
    a, b, c, d, passage = (" ".join(words[n : n + 300]) for n in range(0, 1500, 300))
    texts = {
        1: a,
        2: a.encode().upper().decode(),
        3: b,
        4: f"{b} more",
        5: f"{c}: {passage}",
    }
    texts |= {
        6: f"{passage}, {d}",
        7: passage[:200],
        8: "12 34",
        9: None,
        10: "",
        None: "the and",
    }
    write_documents(
        tmp_path, [(3, b, None), *((n, text, "en") for n, text in texts.items())]
    )

    segments = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        Warehouse(spark, f"{tmp_path}/out").read(name)
        for name, _ in corpus_pipeline.STAGES
    ]
    expected_ids = (
        [1, 2, 3, 3, 4, 5, 6, 7, None],
        [2, 3, 4, 5, 6, 7],
        [2, 3, 5, 6, 7],
        [2, 3, 5, 6],
    )
    assert [sorted_rows(stage_df.select("doc_id")) for stage_df in stage_dfs[:-1]] == [
        [(doc_id,) for doc_id in ids] for ids in expected_ids
    ]
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs[:-1])
    expected_texts = {2: texts[2], 3: b, 5: texts[5], 6: f", {d}"}
    assert sorted_rows(stage_dfs[-2].select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert {segment.doc_id for segment in segments} == set(expected_texts)

    unpickle_command = [sys.executable, "-I", "-c", LOAD_FUNCTIONS]
    assert (
        shipped
        and not subprocess.run(unpickle_command, input=pickle.dumps(shipped)).returncode
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted_rows(resumed_df) == sorted_rows(segments)


def test_language_filter_keeps_bilingual_and_drops_highly_mixed_or_unknown_text(
    spark, sample_dir
):
    sample_df = read_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    prefixes_df = (
        sample_df.where("n_chars > 900")
        .groupBy("lang")
        .agg(F.max(substring("text", 1, 900)))
    )
    texts = [text for _, text in prefixes_df.collect()]
    rows = [
        (-1, " ".join(texts[:2])),
        (-2, " ".join(texts)),
        (-3, "Совсем другой язык"),
    ]
    docs_df = sample_df.unionByName(
        make_documents(spark, rows), allowMissingColumns=True
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir)
    assert sorted_rows(docs_df.exceptAll(filtered_df).select("doc_id")) == [
        (-2,),
        (-3,),
    ]


def test_documents_without_repeated_passages_are_unchanged(spark):
    docs_df = make_documents(spark, [(1, None), (2, ""), (None, "text")]).withColumn(
        "n_chars", lit(9)
    )
    assert sorted_rows(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    ) == sorted_rows(docs_df)


def test_empty_corpus_produces_no_segments(spark, tmp_path):
    write_documents(tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
