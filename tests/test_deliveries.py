"""Test ingestion of delivered CSV files. The malformed records are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal
from hashlib import sha1

import pytest

from slipgauge import schemas
from slipgauge.plans import imports
from slipgauge.schemas import DELIVERIES, UPDATES, WEATHER
from slipgauge.sources import deliveries
from slipgauge.sources.ledger import LEDGER, QUARANTINE, Ledger
from tests.brute_force import delivered_records
from tests.support import (
    assert_rows,
    make_dataframe,
    read_rows,
    stopped_before_publishing,
    write_folder,
)


def parse_deliveries(spark, table, *csv_texts):
    files = (
        (file_id, table.name, "2025-04-01", text)
        for file_id, text in enumerate(csv_texts)
    )
    columns = "file_id source_table received_date csv_text"
    return deliveries.read_records(make_dataframe(spark, DELIVERIES, columns, *files))


def expected_summary(data_dir):
    counts = Counter(
        (record.file_id, bool(record.row)) for record in delivered_records(data_dir)
    )
    return [
        (
            f["file_id"],
            f["source_table"],
            counts[f["file_id"], True],
            counts[f["file_id"], False],
        )
        for f in read_rows(data_dir, DELIVERIES)
        if f["source_table"] in [table.name for table in schemas.INPUTS]
    ]


def assert_loaded_once(warehouse, data_dir):
    records = list(delivered_records(data_dir))
    for table in schemas.INPUTS:
        accepted = [r for r in records if r.table is table and r.row]
        expected = [
            (r.received_date, r.file_id, r.record_no, *r.row.values()) for r in accepted
        ]
        assert_rows(warehouse.read(f"delivered_{table.name}"), expected)
    assert warehouse.read(QUARANTINE).count() == sum(not r.row for r in records)


def test_import_matches_reference_csv_reader(spark, data_dir, warehouse):
    assert_rows(
        imports.csv_import(spark, data_dir, warehouse.root), expected_summary(data_dir)
    )
    assert_loaded_once(warehouse, data_dir)


def test_progress_rows_include_file_id_and_record_number(spark, data_dir):
    accepted = [r for r in delivered_records(data_dir) if r.table is UPDATES and r.row]
    expected = [(r.file_id, r.record_no, *r.row.values()) for r in accepted]
    assert_rows(imports.csv_import_progress_rows(spark, data_dir), expected)


def test_rejected_records_report_first_applicable_reason(spark, data_dir):
    rejected = [r for r in delivered_records(data_dir) if not r.row]
    expected = [
        (r.file_id, r.record_no, r.table.name, r.reason, r.column_name)
        for r in rejected
    ]
    assert_rows(imports.csv_import_rejects(spark, data_dir), expected)


def test_files_load_exactly_once_across_failures_and_reruns(
    spark, messy_dir, warehouse, tmp_path
):
    files = read_rows(messy_dir, DELIVERIES)
    imports.csv_import(
        spark, write_folder(tmp_path / "a", import_files=files[:30]), warehouse.root
    )
    second_batch_dir = write_folder(tmp_path / "b", import_files=files[:60])
    with stopped_before_publishing(LEDGER):
        imports.csv_import(spark, second_batch_dir, warehouse.root)

    for _ in range(2):
        summary_df = imports.csv_import(spark, messy_dir, warehouse.root)
        assert_rows(summary_df, expected_summary(messy_dir))
    assert_loaded_once(warehouse, messy_dir)


def test_csv_formatting_does_not_affect_parsed_rows(spark):
    records_df = parse_deliveries(
        spark,
        UPDATES,
        'update_id,actual_pct_complete,remarks\n7,1.005,"a ""b"",\nc\\"\n',
        '\N{BYTE ORDER MARK}"remarks",x,update_id,actual_pct_complete\r\n\r\n'
        '"a ""b"",\nc\\",,"7","1.005"',
    )
    accepted_df = deliveries.accepted_rows(records_df, UPDATES)
    actual_df = accepted_df.select(
        "record_no", "update_id", "task_id", "actual_pct_complete", "remarks"
    )
    assert_rows(actual_df, [(1, 7, None, Decimal("1.01"), 'a "b",\nc\\')] * 2)


def test_long_fields_are_not_truncated(spark):
    remark = 'a "quoted" word, and a line break\n' * 50_000
    text = 'update_id,remarks\n1,"{}"\n'.format(remark.replace('"', '""'))
    assert (
        deliveries.accepted_rows(parse_deliveries(spark, UPDATES, text), UPDATES)
        .first()
        .remarks
        == remark
    )


def test_large_file_is_split_across_partitions(spark):
    # Checksums compress poorly, so the data stays too large for Spark to keep in one partition.
    lines = (f"{n},{sha1(str(n).encode()).hexdigest()}\n" for n in range(200_000))
    text = "weather_id,checksum\n" + "".join(lines)
    accepted_df = deliveries.accepted_rows(
        parse_deliveries(spark, WEATHER, text), WEATHER
    )
    assert accepted_df.where("weather_id + 1 = record_no").count() == 200_000
    assert accepted_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_quote_in_unquoted_field_does_not_merge_records(spark):
    records_df = parse_deliveries(
        spark, UPDATES, 'update_id,remarks\n1,6" pipe\n2,8" pipe\n'
    )
    accepted_df = deliveries.accepted_rows(records_df, UPDATES).select(
        "update_id", "remarks"
    )
    assert_rows(accepted_df, [(1, '6" pipe'), (2, '8" pipe')])


@pytest.mark.parametrize(
    "record, reason, column",
    [
        ("x,2025-01-01", "field_count", None),
        ("x,2025-01-01,NULL", "missing_key", "weather_id"),
        ("x,2025-02-30,5", "bad_value", "weather_date"),
    ],
)
def test_quarantine_preserves_raw_record(spark, record, reason, column):
    records_df = parse_deliveries(
        spark, WEATHER, f"rainfall_mm,weather_date,weather_id\n{record}\n"
    )
    rejected_df = deliveries.rejected_records(records_df)
    assert_rows(rejected_df, [(0, 1, WEATHER.name, reason, column, record)])


def test_later_received_date_takes_precedence_over_higher_file_id(spark, warehouse):
    files_df = make_dataframe(
        spark,
        DELIVERIES,
        "file_id source_table received_date csv_text",
        (1, WEATHER.name, "2025-04-02", "weather_id,project_id\n5,10\n5,11\n5,bad\n"),
        (2, WEATHER.name, "2025-04-01", "weather_id,project_id\n5,12\n"),
    )
    ledger = Ledger(warehouse)
    ledger.load(files_df, [WEATHER])
    latest_df = ledger.winners(WEATHER)
    assert_rows(
        latest_df.select("received_date", "project_id"), [(date(2025, 4, 2), 11)]
    )
