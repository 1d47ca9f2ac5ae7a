"""Column, type and primary key definitions for the input tables and the star schema."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
INT = IntegerType()
FLAG = ByteType()
TEXT = StringType()
DATE = DateType()
AMOUNT = DecimalType(10, 2)
RATIO = DecimalType(10, 3)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and ordered columns.

    ``key`` is the primary key. ``month_column`` is the date column used for monthly partitioning,
    if any. ``aliases`` maps alternative CSV header names to the declared column names, and
    ``optional`` lists the columns a CSV may omit because the star schema does not need them.
    """

    name: str
    columns: dict[str, DataType]
    key: str | None = None
    month_column: str | None = None
    aliases: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def pick(self, *names: str) -> dict[str, DataType]:
        """Return the named column definitions, for use in declaring a derived table."""
        return {name: self.columns[name] for name in names}


PROJECTS = Table(
    "projects",
    {
        "project_id": LONG,
        "project_name": TEXT,
        "project_type": TEXT,
        "client_type": TEXT,
        "state": TEXT,
        "city": TEXT,
        "start_date": DATE,
        "planned_end_date": DATE,
        "revised_end_date": DATE,
        "contract_duration_days": INT,
        "project_value_cr": AMOUNT,
        "contractor_name": TEXT,
        "consultant_name": TEXT,
        "current_project_status": TEXT,
    },
    key="project_id",
)

TASKS = Table(
    "tasks",
    {
        "task_id": LONG,
        "project_id": LONG,
        "wbs_level": INT,
        "task_name": TEXT,
        "task_category": TEXT,
        "planned_start_date": DATE,
        "planned_end_date": DATE,
        "planned_duration_days": INT,
        "task_weight_pct": AMOUNT,
        "critical_flag": TEXT,
        "baseline_sequence_no": INT,
    },
    key="task_id",
)

UPDATES = Table(
    "task_progress_updates",
    {
        "update_id": LONG,
        "task_id": LONG,
        "project_id": LONG,
        "update_date": DATE,
        "planned_pct_complete": AMOUNT,
        "actual_pct_complete": AMOUNT,
        "actual_start_date": DATE,
        "actual_finish_date": TEXT,
        "status_flag": TEXT,
        "delay_reason_code": TEXT,
        "remarks": TEXT,
    },
    key="update_id",
)

ISSUES = Table(
    "issues_ncr_rfi",
    {
        "issue_id": LONG,
        "project_id": LONG,
        "task_id": LONG,
        "issue_type": TEXT,
        "severity": TEXT,
        "reported_date": DATE,
        "resolved_date": DATE,
        "approval_delay_days": INT,
        "issue_status": TEXT,
    },
    key="issue_id",
    optional=("resolved_date",),
)

WEATHER = Table(
    "weather_log",
    {
        "weather_id": LONG,
        "project_id": LONG,
        "weather_date": DATE,
        "rainfall_mm": AMOUNT,
        "temperature_c": AMOUNT,
        "weather_severity": TEXT,
        "work_stop_flag": TEXT,
    },
    key="weather_id",
    aliases={"date": "weather_date"},
)

DEPENDENCIES = Table(
    "task_dependencies",
    {
        "project_id": LONG,
        "predecessor_task_id": LONG,
        "successor_task_id": LONG,
        "lag_days": INT,
        "critical_dependency_flag": TEXT,
    },
    optional=("predecessor_task_id", "successor_task_id", "lag_days"),
)

INPUTS = (PROJECTS, TASKS, UPDATES, ISSUES, WEATHER, DEPENDENCIES)
KEYED_INPUTS = tuple(table for table in INPUTS if table.key)

REVISIONS = Table(
    "project_revisions",
    {"revision_id": LONG, "revision_date": DATE, **PROJECTS.columns},
    key="revision_id",
)

DELIVERIES = Table(
    "import_files",
    {
        "file_id": LONG,
        "file_name": TEXT,
        "source_table": TEXT,
        "received_date": DATE,
        "csv_text": TEXT,
    },
    key="file_id",
)

SCORING_BANDS = Table(
    "scoring_bands",
    {
        "band_id": LONG,
        "model_name": TEXT,
        "metric": TEXT,
        "weight": AMOUNT,
        "at_least": AMOUNT,
        "points": INT,
    },
    key="band_id",
)

_PROJECT_IDENTITY = PROJECTS.pick(
    "project_id",
    "project_name",
    "project_type",
    "client_type",
    "state",
    "city",
    "contractor_name",
    "consultant_name",
)

DIM_PROJECTS = Table(
    "DimProjects",
    {
        **_PROJECT_IDENTITY,
        "start_date": DATE,
        "planned_end_date": DATE,
        "revised_end_date": DATE,
        "contract_duration_days": INT,
        "project_value_cr": AMOUNT,
        "current_project_status": TEXT,
        "actual_delay_days": INT,
        "actual_duration_days": INT,
        "delay_percentage": AMOUNT,
    },
    key="project_id",
)

DIM_TASKS = Table("DimTasks", TASKS.columns, key="task_id")

DIM_DELAY_REASONS = Table(
    "DimDelayReasons",
    {
        "reason_id": LONG,
        "reason_code": TEXT,
        "reason_description": TEXT,
        "reason_category": TEXT,
    },
    key="reason_id",
)

DIM_DATE = Table(
    "DimDate",
    {
        "calendar_date": DATE,
        "year": INT,
        "quarter": INT,
        "month": INT,
        "day": INT,
        "iso_weekday": INT,
    },
    key="calendar_date",
)

# Project fact measures, aggregated from tasks, progress reports, issues, weather and dependencies.
PROJECT_MEASURES = {
    "total_tasks": LONG,
    "critical_tasks_count": LONG,
    "avg_completion_pct": AMOUNT,
    "avg_progress_velocity": RATIO,
    "blocked_tasks_count": LONG,
    "completed_tasks_count": LONG,
    "in_progress_tasks_count": LONG,
    "material_delay_count": LONG,
    "labour_shortage_count": LONG,
    "weather_impact_count": LONG,
    "approval_pending_count": LONG,
    "total_issues": LONG,
    "high_severity_issues": LONG,
    "open_issues": LONG,
    "avg_approval_delay_days": AMOUNT,
    "ncr_count": LONG,
    "rfi_count": LONG,
    "safety_count": LONG,
    "work_stop_days": LONG,
    "severe_weather_days": LONG,
    "avg_rainfall": AMOUNT,
    "critical_dependencies": LONG,
}

FACT_PROJECT_METRICS = Table(
    "FactProjectMetrics",
    {
        **_PROJECT_IDENTITY,
        "current_project_status": TEXT,
        "actual_delay_days": INT,
        "delay_percentage": AMOUNT,
        "contract_duration_days": INT,
        "project_value_cr": AMOUNT,
        **PROJECT_MEASURES,
        "risk_score": AMOUNT,
        "risk_category": TEXT,
    },
    key="project_id",
)

FACT_TASK_PROGRESS = Table(
    "FactTaskProgress",
    {
        **UPDATES.columns,
        "actual_finish_date": DATE,
        "progress_variance": AMOUNT,
        "progress_velocity": RATIO,
        "days_since_start": INT,
        "is_completed": FLAG,
        "is_delayed": FLAG,
    },
    key="update_id",
    month_column="update_date",
)

FACT_ISSUES = Table(
    "FactIssues",
    {
        **ISSUES.pick(*(name for name in ISSUES.columns if name != "resolved_date")),
        "is_open": FLAG,
        "severity_score": INT,
    },
    key="issue_id",
    month_column="reported_date",
)

FACT_WEATHER_IMPACT = Table(
    "FactWeatherImpact",
    {
        **WEATHER.columns,
        "work_stopped": FLAG,
        "severity_score": INT,
        "heavy_rainfall_flag": FLAG,
        "extreme_temp_flag": FLAG,
    },
    key="weather_id",
    month_column="weather_date",
)

STAR_TABLES = (
    DIM_PROJECTS,
    DIM_TASKS,
    DIM_DELAY_REASONS,
    FACT_PROJECT_METRICS,
    FACT_TASK_PROGRESS,
    FACT_ISSUES,
    FACT_WEATHER_IMPACT,
)
