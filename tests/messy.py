"""Generate a random portfolio with frequent edge cases. All data is synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from slipgauge import schemas
from slipgauge.schemas import Table

LARGEST_ID = 2**63 - 1

# Synthetic edge-case strings and deliberately corrupt values for the tests.
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "NULL",
    "None",
    'a 6" pipe, "twice"',
    "two\nlines",
    "carriage\r\nreturn\r",
    "ends in \\",
    "#hash – é 🏗️",
]
CORRUPT_VALUES = [
    "",
    "NULL",
    "x",
    " 1",
    "1\n",
    "+1",
    "1.",
    ".5",
    "1e2",
    "1.005",
    "-0",
    "007",
    "٣",
    "2147483648",
    "9223372036854775808",
    "99999999.995",
    "2024-02-30",
    "2024-2-3",
    "2024-02-29",
    "0000-01-01",
]

_CHOICES = {
    "project_type": ["Road", "Rail", "rail"],
    "client_type": ["Utility", "Ministry"],
    "state": ["North", "South"],
    "city": ["Twin", "Port", ""],
    "contractor_name": ["Alder", "alder", "Alder ", "Birch", ""],
    "current_project_status": ["On Track", "Delayed", "Critical", "delayed"],
    "contract_duration_days": [0, -8, 8, 16, 400, 833],
    "task_category": ["Frame", "Power", ""],
    "planned_duration_days": [-1, 0, 3, 10, 45],
    "task_weight_pct": [-1, 0, 0.01, 1.5, 7],
    "critical_flag": ["Y", "Y", "N", "y", ""],
    "planned_pct_complete": [-5, 0, 3, 16, 30, 48, 100],
    "actual_pct_complete": [-1, 0, 1, 21, 49.99, 50, 99.99, 100, 120],
    "actual_finish_date": [
        "",
        "TBC",
        "2024-07",
        "2023-02-30",
        "2024-03-01",
        "2024-03-01\n",
    ],
    "status_flag": [
        "In Progress",
        "Blocked",
        "Blocked",
        "Completed",
        " blocked ",
        "Bloc\N{KELVIN SIGN}ed",
        "",
    ],
    "delay_reason_code": [
        "None",
        "none",
        "",
        "Material Delay",
        "Labour Shortage",
        "Weather Impact",
        "Weather Impact",
        "Approval Pending",
        "Ｚoning",
        "🌊 Flood",
    ],
    "issue_type": ["NCR", "RFI", "Safety", "rfi"],
    "severity": ["High", "High", "Medium", "Low", "HIGH"],
    "approval_delay_days": [-3, 0, 7, 40],
    "issue_status": ["Open", "Open", "Open", "Closed", "Open "],
    "rainfall_mm": [0, 0.25, 35, 100, 100.01],
    "temperature_c": [-99.9, 4.99, 5, 20, 40, 40.01],
    "weather_severity": ["Normal", "Moderate", "Severe", "severe"],
    "work_stop_flag": ["Y", "Y", "N", "y"],
    "lag_days": [-20, -2, 0, 5],
    "critical_dependency_flag": ["Y", "N", "y"],
    "model_name": ["audit", "board", "lender"],
    "metric": [
        "actual_delay_days",
        "blocked_pct",
        "work_stop_days",
        "open_issues",
        "Blocked_pct",
    ],
    "weight": [0.25, 0.5, -0.1],
    "at_least": [0, 12.5, 20, 25, 40, 66],
    "points": [0, 35, 100],
}

# Cluster dates around these days to cover ties, consecutive days and period boundaries.
_SKEWED_DATES = [
    date(2021, 12, 31),
    date(2024, 2, 29),
    date(2024, 11, 30),
    date(2025, 3, 31),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables. One hot project and task each get about a third of the rows."""
    rng = Random(seed)
    project_ids = [*range(-1, 12), LARGEST_ID]
    task_ids = [*range(-2, 110), LARGEST_ID - 1, LARGEST_ID]

    def pick_foreign_key(ids: list[int]) -> int:
        return ids[2] if rng.random() < 1 / 3 else rng.choice([*ids, 777, 778])

    def make_value(table: Table, name: str):
        if rng.random() < 0.06:
            return None
        if name in _CHOICES:
            return rng.choice(_CHOICES[name])
        if name.endswith(("project_id", "task_id")):
            return pick_foreign_key(project_ids if name == "project_id" else task_ids)
        if table.columns[name] == schemas.DATE:
            return rng.choice(_SKEWED_DATES) + timedelta(rng.randint(-16, 16))
        if table.columns[name] == schemas.TEXT:
            return rng.choice(EDGE_CASE_TEXTS)
        return rng.randint(1, 900)

    def make_row(table: Table, **overrides) -> dict:
        return {name: make_value(table, name) for name in table.columns} | overrides

    def make_log_rows(table: Table, size: int, make_overrides=dict) -> list[dict]:
        ids = rng.sample(
            [*range(-5, size), *range(2**40, 2**40 + size), LARGEST_ID], size
        )
        rows = [make_row(table, **{table.key: key}, **make_overrides()) for key in ids]
        rows += rng.choices(rows, k=size // 10) + rows[:1] * 30
        return rng.sample(rows, len(rows))

    def make_project(project_id: int) -> dict:
        project = make_row(schemas.PROJECTS, project_id=project_id)
        if project["planned_end_date"] and project["revised_end_date"]:
            delay_days = rng.choice([-1, 0, 19, 20, 40, 65, 66, 96])
            project["revised_end_date"] = project["planned_end_date"] + timedelta(
                delay_days
            )
        return project

    projects = [make_project(key) for key in project_ids]
    tasks = [make_row(schemas.TASKS, task_id=key) for key in task_ids]

    def make_revision() -> dict:
        unchanged = rng.random() < 0.5
        snapshot = (
            rng.choice(projects[1:])
            if unchanged
            else make_project(pick_foreign_key(project_ids))
        )
        revision_date = rng.choice(_SKEWED_DATES) + timedelta(rng.randint(0, 1))
        return snapshot | {"revision_date": revision_date}

    def make_dependency() -> dict:
        first_task = rng.choice(tasks)
        project_tasks = [
            task for task in tasks if task["project_id"] == first_task["project_id"]
        ]
        second_task = rng.choice(project_tasks if rng.random() < 0.85 else tasks)
        edge = sorted(
            [first_task["task_id"], second_task["task_id"]], reverse=rng.random() < 0.12
        )
        overrides = dict(zip(["predecessor_task_id", "successor_task_id"], edge))
        return make_row(
            schemas.DEPENDENCIES, **(overrides if rng.random() < 0.9 else {})
        )

    def make_band(band_id: int) -> dict:
        required_columns = ("model_name", "metric", "weight", "points")
        overrides = {name: rng.choice(_CHOICES[name]) for name in required_columns}
        return make_row(schemas.SCORING_BANDS, band_id=band_id, **overrides)

    tables = {
        "projects": projects,
        "tasks": tasks,
        "task_progress_updates": make_log_rows(schemas.UPDATES, 900),
        "issues_ncr_rfi": make_log_rows(schemas.ISSUES, 900),
        "weather_log": make_log_rows(schemas.WEATHER, 3000),
        "task_dependencies": [make_dependency() for _ in range(130)],
        "project_revisions": make_log_rows(schemas.REVISIONS, 70, make_revision),
        "scoring_bands": [
            *map(make_band, range(40)),
            make_band(40) | {"model_name": "idle", "metric": "?"},
        ],
    }

    def make_delivery(file_id: int) -> dict:
        table = rng.choice(schemas.INPUTS)
        existing_keys = (
            [row[table.key] for row in tables[table.name][:12]] if table.key else []
        )
        key_overrides = (
            (
                {table.key: rng.choice([*existing_keys, 777, 5000])}
                if existing_keys
                else {}
            )
            for _ in range(9)
        )
        rows = [make_row(table, **key) for key in key_overrides][
            : rng.choice([0, 3, 9, 9])
        ]
        return {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "source_table": rng.choice([table.name] * 12 + [None, table.name.upper()]),
            "received_date": date(2025, 4, rng.randint(1, 3)),
            "csv_text": (
                _generate_messy_csv(rng, table, rows) if rng.random() < 0.95 else ""
            ),
        }

    return tables | {"import_files": [make_delivery(file_id) for file_id in range(90)]}


def _generate_messy_csv(rng: Random, table: Table, rows: list[dict]) -> str:
    """Serialize rows like a site office CSV, with shuffled columns and some malformed records."""
    header = [name for name in [*table.columns, "channel"] if rng.random() < 0.93]
    rng.shuffle(header)
    line_ending = rng.choice(["\n", "\r\n"])

    def format_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n") + line_ending * rng.choice(
            [1, 1, 1, 2]
        )

    def format_field(value) -> str:
        if rng.random() < 0.03:
            return rng.choice(CORRUPT_VALUES)
        if value is None:
            return rng.choice(["", "NULL"])
        return str(Decimal(str(value)) if isinstance(value, float) else value)

    lines = [format_line(header)]
    for row in rows:
        fields = [format_field(row.get(name)) for name in header]
        lines.append(
            format_line(rng.choice([fields] * 14 + [fields[:-1], [*fields, ""]]))
        )
    text = rng.choice(["", "", "\N{BYTE ORDER MARK}", line_ending]) + "".join(lines)
    return text.removesuffix(line_ending) if rng.random() < 0.3 else text
