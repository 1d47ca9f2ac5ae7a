"""Tests for table publishing and the shared working directory."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, floor

from slipgauge import Warehouse
from slipgauge.errors import AuditError, InputError
from slipgauge.session import CHECKPOINT_DIR, new_shared_path
from slipgauge.sources.files import Files, fingerprint, working_table
from tests.support import assert_rows, stopped_before_publishing


def ids(df):
    return sorted(row.id for row in df.collect())


def test_overwrite_preserves_existing_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.write("Numbers", spark.range(3))
    warehouse.write("Numbers", spark.range(5, 7))
    assert (ids(snapshot_df), ids(warehouse.read("Numbers"))) == ([0, 1, 2], [5, 6])


def test_interrupted_write_is_not_visible_to_readers(spark, warehouse):
    with stopped_before_publishing("Numbers"):
        warehouse.write("Numbers", spark.range(3))
    with pytest.raises(InputError, match="Numbers has not been published"):
        warehouse.read("Numbers")
    assert ids(warehouse.write("Numbers", spark.range(2))) == [0, 1]


@pytest.mark.parametrize("bad_ids", ["1, 1", "1, NULL"])
def test_duplicate_or_null_key_fails_audit_and_keeps_previous_version(
    spark, warehouse, bad_ids
):
    warehouse.write("Numbers", spark.range(2), key="id")
    with pytest.raises(AuditError, match="Numbers was not published"):
        warehouse.write(
            "Numbers", spark.sql(f"SELECT explode(array({bad_ids})) AS id"), key="id"
        )
    assert ids(warehouse.read("Numbers")) == [0, 1]


def test_key_uniqueness_check_includes_retained_partitions(spark, warehouse):
    warehouse.write("Numbers", spark.range(2), part=0)
    with pytest.raises(AuditError):
        warehouse.write("Numbers", spark.range(1), key="id", part=1, replacing=[1])


def test_partition_overwrite_replaces_or_clears_only_listed_partitions(
    spark, warehouse
):
    partition_expr = floor(col("id") / 10)
    warehouse.write("Numbers", spark.range(-10, 30, 5), part=partition_expr)
    warehouse.write(
        "Numbers", spark.range(11, 12), part=partition_expr, replacing=[1, 2]
    )
    assert ids(warehouse.read("Numbers")) == [-10, -5, 0, 5, 11]
    assert ids(warehouse.read("Numbers", parts=[-1, 2])) == [-10, -5]


def test_cleanup_removes_only_versions_from_current_run(spark, warehouse):
    Warehouse(spark, warehouse.root).write("Numbers", spark.range(1))
    warehouse.write("Numbers", spark.range(1, 2))
    warehouse.write("Numbers", spark.range(2, 3), part=0)
    warehouse.write("Numbers", spark.range(3, 4), part=1, replacing=[1])
    warehouse.discard_own_versions("Numbers", keep=1)

    remaining_versions = sorted(
        path.name for path in Path(warehouse.root, "Numbers").iterdir()
    )
    assert remaining_versions == ["v000001", "v000003", "v000004"]
    assert warehouse.superseded("Numbers") == [warehouse.path("Numbers", "v000001")]
    assert ids(warehouse.read("Numbers")) == [2, 3]


def test_existing_directory_cannot_be_claimed_or_released(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        files.claim(str(tmp_path))
    files.release(str(tmp_path))
    assert tmp_path.exists()


def test_working_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with working_table(spark, spark.range(1)) as df:
        assert_rows(df, [(0,)])
        file_path = df.inputFiles()[0]
    assert spark.conf.get(CHECKPOINT_DIR) in file_path
    assert not Files(spark, file_path).exists(file_path)


def test_shared_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_shared_path(mock_spark, "output")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    original_fingerprint = fingerprint(spark, [str(tmp_path)])
    assert fingerprint(spark, [str(tmp_path)]) == original_fingerprint
    (tmp_path / "a.csv").write_text("id\n12\n")
    assert fingerprint(spark, [str(tmp_path)]) != original_fingerprint
