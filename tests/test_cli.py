import re
from datetime import date
from pathlib import Path

import pytest

from logvigil import session
from logvigil.catalog import discover_jobs
from logvigil.cli import build_parser, main
from logvigil.sources import files
from tests.helpers import assert_matches_definition, log_line, write_table


def test_batch_job_prints_result(spark, awkward_data, setting, capsys):
    setting("spark.sql.session.timeZone", "UTC")
    main(["unmapped_labels", awkward_data])
    assert "port_scan" in capsys.readouterr().out


def test_streaming_job_accepts_stream_options_and_saves_result(
    spark, awkward_data, setting, output
):
    setting("spark.sql.session.timeZone", "UTC")
    options = [
        "--output",
        output,
        "--files-per-batch",
        "1",
        "--save",
        f"{output}/result",
    ]
    main(["stream_event_feed", awkward_data, *options])
    result = spark.read.parquet(f"{output}/result")
    assert_matches_definition(result, "stream_event_feed", awkward_data)


@pytest.mark.parametrize("job", ["log_bounds", "stream_event_feed", "split_train_test"])
def test_exits_when_input_table_is_missing(spark, setting, tmp_path, job):
    setting("spark.sql.session.timeZone", "UTC")
    with pytest.raises(SystemExit, match="holds no table"):
        main([job, write_table(tmp_path, "class_names", [])])


def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, setting, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", 10)
    (tmp_path / "a.log").write_text(log_line().ljust(2_500))
    setting("spark.sql.session.timeZone", "UTC")
    setting("spark.sql.shuffle.partitions", "4")
    main(["log_bounds", f"{tmp_path}/*.log"])
    assert session.shuffle_partitions(spark) == 4
    spark.conf.unset("spark.sql.shuffle.partitions")
    session.tune_shuffle_partitions(spark, files.total_size(spark, f"{tmp_path}/*.log"))
    assert session.shuffle_partitions(spark) == 250


def test_option_types_match_job_parameters():
    args = build_parser().parse_args(
        ["backfill_log_scores", "logs", "--first-day", "2024-03-05"]
    )
    assert (args.first_day, args.last_day, args.output) == (
        date(2024, 3, 5),
        date.max,
        None,
    )


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in [[], *([name] for name in discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: logvigil" in capsys.readouterr().out
