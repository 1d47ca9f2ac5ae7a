"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from slipgauge import schemas
from slipgauge.schemas import Table
from tests.support import read_rows

_INPUTS = {table.name: table for table in schemas.INPUTS}


@dataclass
class Record:
    table: Table
    received_date: date
    file_id: int
    record_no: int
    row: dict | None
    reason: str | None = None
    column_name: str | None = None


def _parse_value(text: str | None, data_type):
    if text in (None, "NULL") or (text == "" and data_type != schemas.TEXT):
        return None
    if data_type == schemas.TEXT:
        return text
    if data_type == schemas.DATE and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if data_type == schemas.AMOUNT and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        if abs(Decimal(text)) < Decimal("99999999.995"):
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if data_type in (schemas.INT, schemas.LONG) and re.fullmatch("-?[0-9]+", text):
        limit = 2**31 if data_type == schemas.INT else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    raise ValueError(text)


def _validate_record(table: Table, header: list[str], fields: list[str]) -> tuple:
    if len(fields) != len(header):
        return None, "field_count"
    raw_values, row = dict(zip(header, fields)), {}
    if table.key and raw_values.get(table.key) in (None, "", "NULL"):
        return None, "missing_key", table.key
    for name, data_type in table.columns.items():
        try:
            row[name] = _parse_value(raw_values.get(name), data_type)
        except ValueError:
            return None, "bad_value", name
    return (row,)


def delivered_records(data_dir: str) -> Iterator[Record]:
    """Parse every delivered record with Python's CSV reader and yield its validation result."""
    for file in read_rows(data_dir, schemas.DELIVERIES):
        if table := _INPUTS.get(file["source_table"]):
            text = io.StringIO(
                file["csv_text"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
            )
            lines = [fields for fields in csv.reader(text) if fields]
            for record_no, fields in enumerate(lines[1:], start=1):
                result = _validate_record(table, lines[0], fields)
                yield Record(
                    table, file["received_date"], file["file_id"], record_no, *result
                )


def winners(data_dir: str, table: Table) -> dict[int, Record]:
    """Return the latest accepted record for each key, by delivery order."""
    accepted = [r for r in delivered_records(data_dir) if r.table is table and r.row]
    accepted.sort(
        key=lambda record: (record.received_date, record.file_id, record.record_no)
    )
    return {record.row[table.key]: record for record in accepted}


def corrected_inputs(data_dir: str) -> dict[str, list[dict]]:
    """Return the six input tables with all deliveries applied."""
    dependencies = schemas.DEPENDENCIES
    added = [
        r.row for r in delivered_records(data_dir) if r.table is dependencies and r.row
    ]
    corrected = {dependencies.name: read_rows(data_dir, dependencies) + added}
    for table in schemas.KEYED_INPUTS:
        rows = {row[table.key]: row for row in read_rows(data_dir, table)}
        rows |= {key: record.row for key, record in winners(data_dir, table).items()}
        corrected[table.name] = list(rows.values())
    return corrected


# Final formula thresholds (descending), with the points for reaching each and for falling below all.
_BANDS = {
    "actual_delay_days": ("96 66 40 20", (100, 75, 50, 25, 10)),
    "blocked_pct": ("14.4 12.6 11.8 9", (100, 70, 40, 20, 5)),
    "work_stop_days": ("80 74 62 54", (100, 70, 40, 20, 5)),
    "open_issues": ("33 30 27 23", (100, 70, 40, 20, 5)),
}


def points_and_delays(data_dir: str) -> dict[int, dict]:
    """Return each project's points per score component, plus its delay under ``days``."""

    def count_by_project(table: Table, column: str, code: str) -> Counter:
        rows = read_rows(data_dir, table, table.key, "project_id", column)
        return Counter(
            {r[table.key]: r["project_id"] for r in rows if r[column] == code}.values()
        )

    def score(value, thresholds: str, points: tuple) -> int:
        return points[
            sum(value is None or value < Fraction(t) for t in thresholds.split())
        ]

    columns = ("update_id", "update_date", "task_id", "project_id", "status_flag")
    reports = read_rows(data_dir, schemas.UPDATES, *columns)
    reports.sort(
        key=lambda report: (report["update_date"] or date.min, report["update_id"])
    )
    latest = {report["task_id"]: report for report in reports}.values()
    blocked = Counter(
        row["project_id"] for row in latest if row["status_flag"] == "Blocked"
    )
    tasks = Counter(
        task["project_id"] for task in read_rows(data_dir, schemas.TASKS, "project_id")
    )
    work_stops = count_by_project(schemas.WEATHER, "work_stop_flag", "Y")
    open_issues = count_by_project(schemas.ISSUES, "issue_status", "Open")
    result = {}
    for project in read_rows(data_dir, schemas.PROJECTS):
        key = project["project_id"]
        end_dates = project["revised_end_date"], project["planned_end_date"]
        days = (end_dates[0] - end_dates[1]).days if all(end_dates) else None
        blocked_pct = Fraction(100 * blocked[key], tasks[key]) if tasks[key] else None
        values = dict(
            zip(_BANDS, (days, blocked_pct, work_stops[key], open_issues[key]))
        )
        result[key] = {name: score(values[name], *_BANDS[name]) for name in _BANDS} | {
            "days": days
        }
    return result


def critical_path(tasks: list[dict], dependencies: list[dict]) -> list[tuple]:
    """Run the critical path method's forward and backward passes by topological level."""
    project = {task["task_id"]: task["project_id"] for task in tasks}
    duration = {
        task["task_id"]: max(task["planned_duration_days"] or 0, 0) for task in tasks
    }
    preds = {task: [] for task in duration}
    succs = {task: [] for task in duration}
    for edge in dependencies:
        src, dst = edge["predecessor_task_id"], edge["successor_task_id"]
        if (
            src != dst
            and project.get(src) is not None
            and project.get(src) == project.get(dst)
        ):
            preds[dst].append((src, edge["lag_days"] or 0))
            succs[src].append((dst, edge["lag_days"] or 0))

    finish, project_end, late_finish = {}, {}, {}
    pending = {task for task in duration if project[task] is not None}
    while ready := {
        task for task in pending if all(src in finish for src, _ in preds[task])
    }:
        for task in ready:
            finish[task] = (
                max([0, *(finish[src] + lag for src, lag in preds[task])])
                + duration[task]
            )
            project_end[project[task]] = max(
                project_end.get(project[task], 0), finish[task]
            )
        pending -= ready
    for task in reversed(finish):
        limits = (
            late_finish[dst] - duration[dst] - lag
            for dst, lag in succs[task]
            if dst in finish
        )
        late_finish[task] = min([project_end[project[task]], *limits])

    def get_schedule(task: int) -> tuple:
        if task not in finish:
            return None, None, None, None
        slack = late_finish[task] - finish[task]
        return finish[task] - duration[task], finish[task], slack, slack == 0

    return [
        (
            task["task_id"],
            task["project_id"],
            task["critical_flag"],
            *get_schedule(task["task_id"]),
        )
        for task in tasks
    ]
