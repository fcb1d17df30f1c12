"""Tests for journals, partitioned tables and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.comparing import assert_rows_equal, get_file_mtimes
from tests.stopping import inject_failure
from tripflow.sources.local import create_local_dataframe
from tripflow.storage import files, scratch
from tripflow.storage.catalog import Database
from tripflow.storage.months import overwrite_month_partitions
from tripflow.storage.parquet import PartitionedTable, read_stage


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL("amount BIGINT, month STRING")
    table = PartitionedTable(spark, str(tmp_path / "table"), schema, "month")
    table.overwrite(create_local_dataframe(spark, [(1, "01"), (2, "02")], schema))
    return table


def add_ten(rows):
    return rows.withColumn("amount", col("amount") + 10)


def test_journal_of_any_length_can_be_reopened(spark, tmp_path):
    for length in range(10):
        journal = files.Journal(spark, str(tmp_path))
        assert list(journal) == [{"step": step} for step in range(length)]
        journal.append({"step": length})
        assert journal[-1] == {"step": length}


def test_concurrent_writer_cannot_overwrite_journal_entry(spark, tmp_path):
    first_writer = files.Journal(spark, str(tmp_path))
    second_writer = files.Journal(spark, str(tmp_path))
    first_writer.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"})


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    fingerprints = [files.compute_fingerprint(spark, [str(tmp_path)])]
    for name, text in [("a", "one"), ("a", "three"), ("b", "one")]:
        (tmp_path / name).write_text(text)
        fingerprints.append(files.compute_fingerprint(spark, [str(tmp_path)]))
    assert files.compute_fingerprint(spark, [f"{tmp_path}/"]) == fingerprints[-1]
    assert len(set(fingerprints)) == 4


def test_update_is_idempotent_and_preserves_other_partitions(table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "table/month=01")
    for _ in range(2):
        table.update_partitions(["02"], add_ten, "first")
    assert_rows_equal(table.read(), [(1, "01"), (12, "02")])
    assert get_file_mtimes(tmp_path / "table/month=01") == mtimes_before


@pytest.mark.parametrize(
    "step",
    [
        (files.Journal, "append", 1),
        (PartitionedTable, "replace_partitions", 1),
        (files.Journal, "append", 2),
    ],
    ids=["rows saved", "update recorded", "partitions replaced"],
)
def test_interrupted_update_is_applied_exactly_once_on_retry(table, step):
    table.update_partitions(["01"], add_ten, "first")
    with inject_failure(*step):
        table.update_partitions(["01", "02"], add_ten, "second")
    table.update_partitions(["01", "02"], add_ten, "second")
    assert_rows_equal(table.read(), [(21, "01"), (12, "02")])


def test_replace_exactly_clears_partition_without_new_rows(spark, table):
    table.replace_exactly(
        create_local_dataframe(spark, [(5, "02"), (6, "03")], table.schema),
        ["01", "03"],
    )
    assert_rows_equal(table.read(), [(2, "02"), (6, "03")])


@pytest.mark.parametrize(
    "folders", [["month"], []], ids=["month folders", "no folders"]
)
@pytest.mark.parametrize(
    "rows", [[(5, "02"), (5, "02"), (6, "03"), (7, None)], []], ids=["rows", "no rows"]
)
def test_full_overwrite_from_source_replaces_all_existing_rows(
    spark, table, tmp_path, folders, rows
):
    source_path = str(tmp_path / "source")
    create_local_dataframe(spark, rows, table.schema).write.parquet(
        source_path, partitionBy=folders
    )
    overwrite_month_partitions(
        read_stage(spark, source_path, table.schema),
        table.path,
        None,
        source=source_path,
    )
    assert_rows_equal(table.read(), rows)


def test_database_name_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Database(spark, "a` LOCATION 'b", str(tmp_path))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "trial"
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_app_scratch_dir(cluster_session)
