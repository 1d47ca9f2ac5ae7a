"""Tests for derived dimension and fact columns against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from slipgauge import Portfolio
from slipgauge.errors import InputError
from slipgauge.operators import dimensions, facts
from slipgauge.operators.tables import clean_dates, conform_schema, preview
from slipgauge.schemas import PROJECTS, TASKS, UPDATES, WEATHER
from tests.support import (
    assert_rows,
    make_dataframe,
    make_records,
    session_setting,
    write_folder,
)


def test_delay_columns(spark):
    projects_df = make_dataframe(
        spark,
        PROJECTS,
        "project_id start_date planned_end_date revised_end_date contract_duration_days",
        (1, "2022-04-12", "2024-07-23", "2024-08-04", 833),
        (2, "2024-01-01", "2024-01-03", "2024-01-02", 800),
        (3, "2024-01-01", "2024-01-02", "2024-01-03", 0),
        (4, "2024-01-01", "2024-01-02", None, 10),
        (5, None, "2024-01-01", "9999-12-31", 1),
    )
    dim_df = dimensions.dim_projects(projects_df).orderBy("project_id")
    assert [row[-3:] for row in dim_df.collect()] == [
        (12, 845, Decimal("1.44")),
        (-1, 1, Decimal("-0.13")),
        (1, 2, None),
        (None, None, None),
        (2_913_173, None, None),
    ]


def test_progress_columns(spark):
    cases = {
        (0, 12): ("12.00", None, 0, 0),
        (9, 6): ("-3.00", "0.667", 0, 1),
        (64, 64): ("0.00", "1.000", 0, 0),
        (48, 100): ("52.00", "2.083", 1, 0),
        (16, 1): ("-15.00", "0.063", 0, 1),
        (16, -1): ("-17.00", "-0.063", 0, 1),
        (None, 100): (None, None, 1, 0),
        (0.01, -99_999_999.99): (None, None, 0, 1),
    }
    columns = "update_id planned_pct_complete actual_pct_complete"
    updates_df = make_dataframe(
        spark, UPDATES, columns, *((n, *case) for n, case in enumerate(cases))
    )
    derived_df = facts.fact_task_progress(updates_df).selectExpr(
        "update_id",
        "string(progress_variance)",
        "string(progress_velocity)",
        "is_completed",
        "is_delayed",
    )
    assert_rows(
        derived_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_weather_flags_at_thresholds(spark):
    weather_df = make_dataframe(
        spark,
        WEATHER,
        "weather_id rainfall_mm temperature_c weather_severity work_stop_flag",
        (1, 100, 40, "Severe", "N"),
        (2, 100.01, 40.01, "Moderate", "Y"),
        (3, None, 5, "severe", "y"),
        (4, 0, 4.99, None, None),
    )
    flags = [
        row[-4:]
        for row in facts.fact_weather_impact(weather_df).orderBy("weather_id").collect()
    ]
    assert flags == [(0, 3, 0, 0), (1, 2, 1, 1), (0, 1, 0, 0), (0, 1, 0, 1)]


@pytest.mark.parametrize("readings, days", [(40_000, 1), (160_000, 1), (160_000, 1500)])
def test_partition_size_stays_bounded_as_input_grows(spark, readings, days):
    base_df = make_dataframe(spark, WEATHER, "project_id", (1,)).drop(
        "weather_id", "weather_date"
    )
    readings_df = spark.range(readings).selectExpr(
        "id AS weather_id",
        f"date_add(DATE '2024-01-01', int(id % {days})) AS weather_date",
    )
    weather_df = readings_df.union(readings_df.where("weather_id % 100 = 0")).crossJoin(
        base_df
    )
    with session_setting(spark, facts.WRITE_PARTITION_ROWS, 10_000):
        fact_df = facts.fact_weather_impact(weather_df)
    row_counts = [
        count for _, count in fact_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == readings and max(row_counts) <= 20_000


def test_updates_are_colocated_by_task_id_except_for_heavy_keys(spark):
    base_df = make_dataframe(spark, UPDATES, "project_id", (1,)).drop(
        "update_id", "task_id"
    )
    updates_df = spark.range(300_000).selectExpr(
        "id AS update_id", "if(id % 2 = 0, NULL, id % 1000) AS task_id"
    )
    with session_setting(spark, facts.WRITE_PARTITION_ROWS, 50_000):
        fact_df = facts.fact_task_progress(updates_df.crossJoin(base_df))
    partitions_df = fact_df.select("task_id", spark_partition_id()).distinct()
    partition_counts = dict(
        partitions_df.groupBy("task_id").count().where("count > 1").collect()
    )
    assert list(partition_counts) == [None] and partition_counts[None] >= 6


def test_averages_round_half_away_from_zero_and_overflow_to_null(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        projects=make_records("project_id", (1,), (2,), (3,)),
        weather_log=make_records(
            "weather_id project_id rainfall_mm",
            (1, 1, 1),
            (2, 1, 1.01),
            (3, 2, -1),
            (4, 2, -1.01),
        ),
        issues_ncr_rfi=make_records(
            "issue_id project_id approval_delay_days", (1, 1, 2_000_000_000)
        ),
    )
    fact_df = facts.fact_project_metrics(Portfolio.from_parquet(spark, data_dir))
    averages_df = fact_df.select(
        "project_id", "avg_rainfall", "avg_approval_delay_days"
    )
    assert_rows(
        averages_df, [(1, Decimal("1.01"), None), (2, Decimal("-1.01"), 0), (3, 0, 0)]
    )


def test_clean_dates_keeps_only_valid_iso_dates(spark):
    # Synthetic examples of invalid dates.
    invalid_dates = [
        "",
        "2023-02-29",
        "2024-07",
        "2024-7-1",
        "2024-02-29 ",
        "0000-01-01",
    ]
    raw_dates = ["2024-02-29", *invalid_dates, None]
    df = make_dataframe(
        spark, UPDATES, "update_id actual_finish_date", *enumerate(raw_dates)
    )
    cleaned_df = clean_dates(df, ["actual_finish_date"]).select(
        "update_id", "actual_finish_date"
    )
    assert_rows(cleaned_df.dropna(), [(0, date(2024, 2, 29))])


def test_columns_are_resolved_by_name(spark):
    df = make_dataframe(
        spark, TASKS, "task_id project_id task_name", (1, 2, " Pour slab ")
    )
    reordered_df = df.selectExpr(
        *(f"string({name})" for name in reversed(df.columns)), "0 AS x"
    )
    assert_rows(Portfolio.from_frames({"tasks": reordered_df}).tasks, df.collect())
    with pytest.raises(InputError, match="tasks lacks .* wbs_level"):
        conform_schema(df.drop("wbs_level"), TASKS)


def test_preview_sorts_before_limit_and_select(spark):
    df = spark.range(50).selectExpr("-id AS place", "id")
    assert preview(df, 2, columns=["id"], order_by=["place"]).collect() == [
        (49,),
        (48,),
    ]
