"""Daily aggregates of the three detail fact tables, joined to the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from slipgauge import codes
from slipgauge.errors import AuditError
from slipgauge.operators.tables import union_by_name
from slipgauge.session import checkpoint

_YEAR_TO_DATE_COLUMNS = ("delayed_updates", "issue_count", "work_stops")


def daily_activity(
    calendar: DataFrame, progress: DataFrame, issues: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count updates, issues and weather readings per day, with three year-to-date totals.

    Rows with a null date are excluded. Raises ``AuditError`` if a date is not in the calendar.
    """
    is_severe = col("severity_score") == codes.ISSUE_SEVERITY_SCORES[codes.HIGH]
    facts = [
        (
            progress,
            "update_date",
            "update_count",
            "delayed_updates",
            col("is_delayed") == 1,
        ),
        (issues, "reported_date", "issue_count", "high_severity_issues", is_severe),
        (
            weather,
            "weather_date",
            "weather_readings",
            "work_stops",
            col("work_stopped") == 1,
        ),
    ]
    fact_counts = union_by_name(
        df.dropna(subset=date_col)
        .groupBy(col(date_col).alias("calendar_date"))
        .agg(count("*").alias(total_col), count_if(condition).alias(flagged_col))
        for df, date_col, total_col, flagged_col, condition in facts
    )
    count_cols = fact_counts.columns[1:]
    daily = fact_counts.groupBy("calendar_date").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    activity = checkpoint(
        calendar.join(daily, "calendar_date", "full").fillna(0, count_cols)
    )
    if (
        unmatched := activity.where("year IS NULL")
        .select(col("calendar_date").cast("string"))
        .first()
    ):
        raise AuditError(
            f"The calendar lacks {unmatched[0]}, on which there are records."
        )
    ytd_window = Window.partitionBy("year").orderBy("calendar_date")
    return activity.withColumns(
        {f"ytd_{name}": F.sum(name).over(ytd_window) for name in _YEAR_TO_DATE_COLUMNS}
    )
