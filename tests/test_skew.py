"""Tests for the skew-handling operators that spread a hot key across multiple Spark tasks."""

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from slipgauge.operators import ordered, skew
from slipgauge.operators.quantiles import exact_quantiles
from slipgauge.operators.skew import find_heavy_keys, salted_join
from tests.support import assert_rows, session_setting


@pytest.fixture
def timeline(spark):
    """Return skewed rows: half have a null key, a sixth key 1; row IDs span many blocks per day."""
    return spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 3 = 0 THEN 1 ELSE id % 97 + 2 END AS key",
        "pmod(hash(id), 5) AS day",
        "(id - 300) * 40000 AS row_id",
        "if(id % 23 = 0, id, NULL) AS rare",
    )


def test_small_dataset_has_no_heavy_keys(timeline):
    assert find_heavy_keys(timeline, "key") is None


@pytest.mark.usefixtures("split_everything")
def test_heavy_keys_include_null(timeline):
    non_skewed_df, skewed_df = find_heavy_keys(timeline, "key").split(timeline)
    assert_rows(skewed_df.select("key").distinct(), [(None,), (1,)])
    assert non_skewed_df.count() == 200


@pytest.mark.usefixtures("split_everything")
def test_splits_thousands_of_heavy_keys_and_no_other_keys(spark):
    df = spark.range(80_000).selectExpr("if(id < 75000, id div 30, id) AS key")
    splits = find_heavy_keys(df, "key").with_pieces(df).distinct()
    assert_rows(
        splits,
        [(key, 3) for key in range(2500)] + [(n, 1) for n in range(75_000, 80_000)],
    )


@pytest.mark.parametrize("limit", [1000, 200, 1])
def test_window_functions_span_block_boundaries(timeline, limit):
    windows = {
        "before": ordered.previous_value(col("rare")),
        "after": ordered.next_value(col("row_id")),
        "total": ordered.preceding_sum(col("rare")),
    }
    rows_by_key, expected = {}, []
    for row in sorted(timeline.collect(), key=lambda row: (row.day, row.row_id)):
        rows_by_key.setdefault(row.key, []).append(row)
    for rows in rows_by_key.values():
        for i, row in enumerate(rows):
            preceding = [
                prev_row.rare for prev_row in rows[:i] if prev_row.rare is not None
            ]
            next_row_id = rows[i + 1].row_id if i + 1 < len(rows) else None
            expected.append(
                (
                    *row,
                    preceding[-1] if preceding else None,
                    next_row_id,
                    sum(preceding),
                )
            )

    duplicated_df = timeline.union(timeline.where("day = 2"))
    heavy_keys = find_heavy_keys(timeline, "key", limit)
    assert_rows(
        ordered.apply_windows(
            duplicated_df, "key", ["day", "row_id"], windows, heavy_keys
        ),
        expected,
    )


@pytest.mark.usefixtures("split_everything")
def test_salted_join_matches_unsalted_join(timeline):
    counts_df = timeline.groupBy("key").count()
    expected = timeline.join(counts_df, "key").collect()
    assert_rows(salted_join(timeline, counts_df, "key", "row_id"), expected)


@pytest.mark.usefixtures("split_everything")
def test_salted_left_join_preserves_unmatched_heavy_keys(spark):
    left_df = spark.range(30_000).selectExpr("id div 20 AS key", "id")
    right_df = spark.range(0, 1500, 2).selectExpr("id AS key", "-id AS detail")
    expected = left_df.join(right_df, "key", "left").collect()
    assert_rows(salted_join(left_df, right_df, "key", "id", "left"), expected)


def test_surrogate_keys_are_consecutive_across_partitions(spark):
    codes_df = spark.range(200_000).selectExpr("md5(string(id)) AS code")
    keyed_df = ordered.add_surrogate_keys(codes_df, ["code"], "number")
    assert keyed_df.select(spark_partition_id()).distinct().count() > 1
    sorted_table = keyed_df.toArrow().sort_by("code")
    assert sorted_table["number"].to_pylist() == list(range(1, 200_001))


@pytest.mark.parametrize("limit, is_broadcast", [(1000, True), (20, True), (2, False)])
def test_id_set_filters_exactly_and_broadcasts_within_limit(
    spark, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(skew, "_MOST_BROADCAST_ROWS", limit)
    members = [*range(-900, 900, 3), 2**63 - 1, -(2**63)]
    non_members = [
        *(n for n in range(-1200, 1200) if n not in members),
        2**63 - 2,
        None,
    ]

    def to_df(ids):
        return spark.createDataFrame([(value,) for value in ids], "id long")

    id_set = skew.build_id_set(to_df([*members, 0, None]), "id")
    df = to_df([*members, *non_members, 0])
    assert_rows(id_set.keep(df), [(value,) for value in [*members, 0]])
    assert_rows(id_set.remove(df), [(value,) for value in non_members])
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        id_set.remove(df).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_exact_quantiles_match_numpy(spark):
    df = spark.range(3000).selectExpr(
        "least(floor(log2(id + 1)), 7) AS key",
        """CASE id % 5 WHEN 0 THEN hash(id) WHEN 1 THEN 0 WHEN 2 THEN 1000 + id / 1e4
            WHEN 3 THEN -1 / id END AS amount""",
    )
    percentiles, groups = (0, 10, 25, 50, 99, 100), {}
    for row in df.dropna().collect():
        groups.setdefault(row.key, []).append(row.amount)
    expected = [
        (key, len(vals), *np.percentile(vals, percentiles))
        for key, vals in groups.items()
    ]
    assert_rows(exact_quantiles(df, "key", "amount", percentiles), expected)
