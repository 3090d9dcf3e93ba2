from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logvigil.sources import files, versioned
from logvigil.sources.scratch import resolve_output_folder, get_checkpoint_folder
from logvigil.sources.versioned import VersionedTable, read_versioned_table


@pytest.fixture
def table(spark, output):
    return VersionedTable(
        spark, output, spark.range(0).schema, F.floor(F.col("id") / 10)
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_is_idempotent_per_version(spark, table, output):
    table.append(spark.range(3), 0)
    VersionedTable(spark, output).append(spark.range(3), 0)
    assert ids(read_versioned_table(spark, output)) == [0, 1, 2]


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.append(spark.range(8, 12), 0)
    unaffected_files = table.read(["0"]).inputFiles()
    snapshot_df = table.read()
    table.merge(spark.range(11, 13), lambda df: df.distinct(), 1)
    assert ids(table.read()) == [8, 9, 10, 11, 12]
    assert table.read(["0"]).inputFiles() == unaffected_files
    assert ids(snapshot_df) == [8, 9, 10, 11]


def test_failed_replace_leaves_table_unchanged(spark, table, output):
    table.append(spark.range(3), 0)
    failing_df = spark.range(3).filter(F.assert_true(F.col("id") < 2).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, 1, table.partitions)
    assert ids(read_versioned_table(spark, output)) == [0, 1, 2]
    table.replace(spark.range(20, 21), 1, table.partitions)
    assert (table.partitions, ids(table.read())) == (["2"], [20])


def test_append_rejects_version_gap(spark, table):
    with pytest.raises(ValueError, match="lacks the versions before 1"):
        table.append(spark.range(3), 1)


def test_repeated_appends_compact_small_files(spark, table, output, monkeypatch):
    monkeypatch.setattr(versioned, "PIECES_PER_LEVEL", 2)
    for version in range(12):
        table.append(spark.range(version % 10, version % 10 + 1), version)
        assert VersionedTable(spark, output).version == version
        assert len(table.read().inputFiles()) <= 4
    assert ids(table.read()) == [0, 0, 1, *range(1, 10)]
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 12 - len(table.read().inputFiles())
    assert all(Path(folder).exists() for folder in unused_folders)


def test_compaction_skips_large_files(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "PIECES_PER_LEVEL", 2)
    monkeypatch.setattr(versioned, "SMALL_FILE_BYTES", 1)
    for version in range(3):
        table.append(spark.range(1), version)
    assert table.unused_folders() == []


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        read_versioned_table(spark, output)


def test_write_text_does_not_overwrite_existing_file(spark, output):
    files.write_text(spark, output, "naïve")
    with pytest.raises(FileExistsError):
        files.write_text(spark, output, "other")
    assert files.read_text(spark, output) == "naïve"


def test_default_output_folder_is_under_session_checkpoint_dir(spark):
    assert resolve_output_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
