"""Operators for the project master change log, where each row is a full project snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from slipgauge.functions.conditions import first_match
from slipgauge.operators.tables import latest_per_key
from slipgauge.schemas import PROJECTS

# A change in any of these columns starts a new version in the schedule history.
SCHEDULE_COLUMNS = ("revised_end_date", "current_project_status", "contractor_name")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each project's latest revision by effective date, then by arrival order."""
    return latest_per_key(revisions, ["project_id"], ["revision_date", "revision_id"])


def merge_actions(projects: DataFrame, latest: DataFrame) -> DataFrame:
    """Classify each revised project as inserted, updated or unchanged by its latest revision."""
    snapshot = struct(*PROJECTS.columns)
    before, after = col("before"), col("after")
    action = first_match(
        [(before.isNull(), "inserted"), (before == after, "unchanged")], "updated"
    )
    return (
        latest.select("project_id", "revision_id", snapshot.alias("after"))
        .join(
            projects.select("project_id", snapshot.alias("before")),
            "project_id",
            "left",
        )
        .select("project_id", "revision_id", action.alias("merge_action"))
    )


def schedule_history(
    revisions: DataFrame, tracked: Sequence[str] = SCHEDULE_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history of the tracked columns, with ``valid_to`` exclusive.

    Only the last revision of each day is kept, which limits a project's window partition to one
    row per calendar day.
    """
    keys = ["project_id", "revision_date"]
    daily = latest_per_key(
        revisions.select(*keys, "revision_id", *tracked), keys, ["revision_id"]
    )
    window = Window.partitionBy("project_id").orderBy("revision_date")
    snapshot = struct(*tracked)
    return (
        daily.withColumn("repeats", snapshot.eqNullSafe(lag(snapshot).over(window)))
        .where("NOT repeats")
        .select(
            "project_id",
            row_number().over(window).alias("version_no"),
            col("revision_date").alias("valid_from"),
            lead("revision_date").over(window).alias("valid_to"),
            *tracked,
        )
    )
