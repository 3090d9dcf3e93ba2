from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logvigil.plans.archive import (
    archive_lines,
    archive_log_by_day,
    backfill_log_scores,
)
from logvigil.plans.log_profile import log_bounds, merge_into_profile, merge_log_profile
from logvigil.plans.rules import detect_error_spikes
from logvigil.sources.logs import read_days, read_numbered_lines
from logvigil.sources.versioned import read_versioned_table
from tests.helpers import (
    assert_matches_definition,
    log_line,
    collect_sorted_tuples,
    write_log_table,
)


@pytest.fixture
def lines(spark, awkward_data):
    return read_numbered_lines(spark, awkward_data)


def inject_failure(lines):
    return lines.filter(F.assert_true(F.col("line_no") < 300).isNull())


def test_overlapping_and_failed_loads_archive_each_line_once(
    spark, awkward_data, lines, output
):
    archive_lines(lines.filter("log_file = 'server-0.log' OR line_no < 100"), output)
    with pytest.raises(PySparkException):
        archive_lines(inject_failure(lines), output)
    archive_lines(lines, output)
    summary = archive_log_by_day(spark, awkward_data, output=output)
    assert_matches_definition(summary, "archive_log_by_day", awkward_data)


def test_rejected_lines_retain_location_text_and_reason(spark, tmp_path, output):
    bad_time_line = log_line(time="yesterday")
    source = write_log_table(tmp_path / "in", [log_line(), "free text", bad_time_line])
    archive_log_by_day(spark, source, output=output)
    archive_df = read_versioned_table(spark, f"{output}/archive")
    assert collect_sorted_tuples(
        archive_df.select("line_no", "log_file", "bucket", "text")
    ) == [
        (0, "a.log", "2024-03-05", None),
        (1, "a.log", "no_match", "free text"),
        (2, "a.log", "bad_time", bad_time_line),
    ]


@pytest.fixture(scope="module")
def archive(spark, awkward_data, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archived"))
    archive_lines(read_numbered_lines(spark, awkward_data), archive_dir)
    return archive_dir


@pytest.mark.parametrize("job", [log_bounds, detect_error_spikes])
def test_archive_and_raw_log_give_same_results(spark, awkward_data, archive, job):
    assert_matches_definition(job(spark, archive), job.__name__, awkward_data)


def test_scoring_archive_prunes_date_partitions(spark, awkward_data, archive):
    day = date(2024, 3, 6)
    input_files = read_days(spark, archive, day, day).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"part=2024-03-06"}
    summary = backfill_log_scores(spark, archive, detectors=awkward_data)
    assert_matches_definition(summary, "backfill_log_scores", awkward_data)


def test_raw_line_reader_rejects_archive(spark, archive):
    with pytest.raises(FileNotFoundError, match="needs the raw lines"):
        read_numbered_lines(spark, archive)


def test_profile_counts_each_file_once_and_recovers_from_failure(
    spark, awkward_data, lines, output
):
    initial_profile = collect_sorted_tuples(
        merge_into_profile(lines.filter("log_file = 'server-2.log'"), output)
    )
    with pytest.raises(PySparkException):
        merge_into_profile(inject_failure(lines), output)
    assert (
        collect_sorted_tuples(merge_into_profile(lines.limit(0), output))
        == initial_profile
    )
    merge_into_profile(lines.filter("log_file != 'server-0.log'"), output)
    profile = merge_log_profile(spark, awkward_data, output=output)
    assert_matches_definition(profile, "merge_log_profile", awkward_data)


def test_backfill_is_idempotent(spark, awkward_data, output):
    day = date(2024, 3, 5)
    single_day_df = backfill_log_scores(
        spark, awkward_data, output=output, first_day=day, last_day=day
    )
    assert {row.log_date for row in single_day_df.collect()} == {day}
    backfill_log_scores(spark, awkward_data, output=output, last_day=day)
    summary = backfill_log_scores(spark, awkward_data, output=output, first_day=day)
    assert_matches_definition(summary, "backfill_log_scores", awkward_data)


def test_backfill_overwrites_only_affected_partition(
    spark, awkward_data, tmp_path, output
):
    def count_requests_by_day(summary):
        return dict(summary.groupBy("log_date").sum("requests").collect())

    before = count_requests_by_day(
        backfill_log_scores(spark, awkward_data, output=output)
    )
    corrected_dir = write_log_table(tmp_path / "in", [log_line()])
    after = count_requests_by_day(
        backfill_log_scores(spark, corrected_dir, output=output, detectors=awkward_data)
    )
    assert after == before | {date(2024, 3, 5): 1}


def test_backfill_clears_days_missing_from_corrected_log(
    spark, awkward_data, tmp_path, output
):
    def collect_dates(summary):
        return {row.log_date for row in summary.collect()}

    before = collect_dates(backfill_log_scores(spark, awkward_data, output=output))
    date_range = {"first_day": date(2024, 3, 5), "last_day": date(2024, 3, 6)}
    corrected_dir = write_log_table(tmp_path / "in", [log_line()])
    after = backfill_log_scores(
        spark, corrected_dir, output=output, detectors=awkward_data, **date_range
    )
    assert before - collect_dates(after) == {date(2024, 3, 6)}
