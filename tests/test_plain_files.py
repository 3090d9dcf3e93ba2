"""Plain-text log and CSV ingestion must not copy the input or silently drop records."""

import random
from pathlib import Path

import pytest

from logvigil.plans.archive import archive_log_by_day
from logvigil.plans.log_profile import merge_log_profile, parse_log_records
from logvigil.schemas import TRAINING_FIELDS
from logvigil.sources.labelled import (
    read_labelled,
    read_numbered_csv,
    write_labelled_csv,
)
from logvigil.sources.logs import read_numbered_lines
from tests.helpers import (
    labelled,
    log_line,
    collect_sorted_tuples,
    collect_tuples,
    write_table,
)


def test_checkpoint_size_does_not_grow_with_line_length(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def measure_checkpoint_bytes(width):
        log_dir = tmp_path / str(width)
        rng = random.Random(0)
        log_dir.mkdir()
        noise = [rng.randbytes(width).hex() for _ in range(2_000)]
        (log_dir / "access.log").write_text("\n".join([*noise, log_line()]))
        existing_paths = set(checkpoint_dir.rglob("*"))
        assert collect_tuples(
            parse_log_records(spark, str(log_dir)).select("line_id")
        ) == [(2_000,)]
        return sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("*")) - existing_paths
            if path.is_file()
        )

    assert measure_checkpoint_bytes(500) < measure_checkpoint_bytes(5) + 1_000


def test_line_numbers_are_stable_when_split_size_changes_between_passes(
    spark, tmp_path, setting
):
    (tmp_path / "a.log").write_text("\n".join(map(str, range(3_000))))
    setting("spark.sql.files.maxPartitionBytes", "3000")
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    setting("spark.sql.files.maxPartitionBytes", "1700")
    assert collect_sorted_tuples(numbered_df.select("line_no", "value")) == [
        (n, str(n)) for n in range(3_000)
    ]


def test_log_rotation_does_not_drop_or_duplicate_lines(spark, tmp_path, output):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()

    def ingest_log(*client_ids):
        (log_dir / "access.log").write_text(
            "".join(f"{log_line(ip=f'ip{n}')}\n" for n in client_ids)
        )
        archived_count = (
            archive_log_by_day(spark, str(log_dir), output=output).first().line_count
        )
        profile_df = merge_log_profile(spark, str(log_dir), output=output)
        return archived_count, profile_df.filter("field = 'method'").first().requests

    assert ingest_log(*range(5)) == (5, 5)
    assert ingest_log(*range(10, 18)) == (13, 13)
    assert ingest_log(*range(10, 18)) == (13, 13)


def test_read_labelled_quarantines_and_counts_rejected_lines(spark, tmp_path, caplog):
    valid_line = "ip,2024-03-05 12:00:00,GET,/a,200,1,-,agent,0,not anomalous"
    lines = [
        ",".join(TRAINING_FIELDS),
        valid_line,
        "too,short",
        valid_line.replace("200", "OK"),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert read_labelled(spark, str(tmp_path)).count() == 1
    assert caplog.messages[-1].startswith("2 lines of")
    rejected_df = spark.read.parquet(caplog.messages[-1].split()[-1]).drop("csv_file")
    expected = [(2, lines[2], "wrong_field_count"), (3, lines[3], "bad_status")]
    assert collect_sorted_tuples(rejected_df) == expected


def test_read_labelled_raises_without_valid_records(spark, tmp_path):
    (tmp_path / "access.log").write_text("first line\nsecond line\nthird line")
    with pytest.raises(ValueError, match="is a labelled request"):
        read_labelled(spark, str(tmp_path))


def test_multiline_csv_round_trip_preserves_row_numbers(spark, tmp_path, output):
    rows = [labelled(n, path=f"/a\n{n}", size=2**40) for n in range(1, 41)]
    labelled_df = read_labelled(spark, write_table(tmp_path, "labelled_requests", rows))
    write_labelled_csv(labelled_df.orderBy("row_id"), output)
    assert collect_sorted_tuples(read_numbered_csv(spark, output)) == rows
