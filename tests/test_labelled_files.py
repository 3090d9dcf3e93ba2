import csv
from collections import Counter
from pathlib import Path

import pytest

from logvigil.plans.labelled_files import (
    export_labelled_csv,
    export_replay_log,
    labelled_table_audit,
    load_labelled_csv,
)
from logvigil.schemas import TRAINING_FIELDS
from logvigil.sources.labelled import read_labelled, read_labelled_csv
from tests.helpers import file_lines, labelled, query, collect_tuples, write_table

HEADER = ",".join(TRAINING_FIELDS)
VALID_CSV_LINE = (
    '192.0.2.1,2024-03-05 10:00:00.250,GET,"/1,2",200,512,-,agent/1,0,not anomalous'
)


@pytest.mark.parametrize(
    "folder, rows", [("labelled_csv", "true"), ("normal_csv", "anomalous = 0")]
)
def test_csv_export_writes_returned_lines_in_time_order(
    spark, awkward_data, output, folder, rows
):
    lines_by_id = dict(
        export_labelled_csv(spark, awkward_data, output=output).collect()
    )
    ordered_ids_sql = f"SELECT row_id FROM labelled_requests WHERE {rows} ORDER BY time NULLS FIRST, row_id"
    parts = file_lines(f"{output}/{folder}")
    assert len(parts) > 1 and all(part[0] == HEADER for part in parts)
    assert "\n".join(line for part in parts for line in part[1:]) == "\n".join(
        lines_by_id[row_id]
        for row_id in query(awkward_data, ordered_ids_sql)["row_id"].to_pylist()
    )


def test_special_characters_round_trip_through_stdlib_csv_reader(
    spark, tmp_path, output
):
    paths = ['say "hi"', "a,b", " padded ", "back\\slash", "two\nlines", "café"]
    rows = [labelled(n, ip="#1", path=path) for n, path in enumerate(paths)]
    export_labelled_csv(
        spark, write_table(tmp_path, "labelled_requests", rows), output=output
    )
    actual = []
    for part in sorted(Path(output).glob("labelled_csv/part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            actual += [(row["ip"], row["path"]) for row in csv.DictReader(csv_file)]
    assert actual == [("#1", path) for path in paths]


def test_csv_round_trip_preserves_training_columns(spark, awkward_data, output):
    export_labelled_csv(spark, awkward_data, output=output)
    original_df = read_labelled(spark, awkward_data).drop("row_id").replace("", None)
    expected = [
        (
            ip,
            time and time.replace(microsecond=time.microsecond // 1_000 * 1_000),
            *other_fields,
        )
        for ip, time, *other_fields in collect_tuples(original_df)
    ]
    assert Counter(
        collect_tuples(read_labelled_csv(spark, f"{output}/labelled_csv"))
    ) == Counter(expected)


def test_read_labelled_loads_exported_csv(spark, tiny_data, output):
    export_labelled_csv(spark, tiny_data, output=output)
    original_df = read_labelled(spark, tiny_data).drop("row_id").replace("", None)
    reloaded_df = read_labelled(spark, f"{output}/labelled_csv").drop("row_id")
    assert Counter(collect_tuples(reloaded_df)) == Counter(collect_tuples(original_df))


def test_replay_log_is_written_in_line_order(spark, tiny_data, output):
    lines = (
        export_replay_log(spark, tiny_data, output=output).orderBy("line_no").collect()
    )
    parts = file_lines(f"{output}/replay_log")
    assert len(parts) > 1
    assert [line for part in parts for line in part] == [row.line for row in lines]


@pytest.fixture
def csv_folder(tmp_path):
    # Synthetic, deliberately malformed lines.
    malformed = [
        VALID_CSV_LINE.replace('"/', "/"),
        VALID_CSV_LINE + ",",
        VALID_CSV_LINE.replace("512", "5000000000"),
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "\n".join([HEADER, VALID_CSV_LINE, *malformed])
    )
    (tmp_path / "csv" / "b.csv").write_text("\n".join([HEADER, VALID_CSV_LINE]))
    return str(tmp_path / "csv")


def test_rejected_lines_are_quarantined_with_reason(spark, csv_folder, output):
    loaded_df = load_labelled_csv(spark, csv_folder, output=output)
    assert [row.path for row in loaded_df.collect()] == ["/1,2", "/1,2"]
    rejected_rows = (
        spark.read.parquet(f"{output}/rejected_lines.parquet")
        .orderBy("line_no")
        .collect()
    )
    assert [
        (Path(row.csv_file).name, row.line_no, row.reason) for row in rejected_rows
    ] == [
        ("a.csv", 2, "bad_quoting"),
        ("a.csv", 3, "wrong_field_count"),
        ("a.csv", 4, "bad_size"),
    ]
    assert rejected_rows[1].value == VALID_CSV_LINE + ","
    assert read_labelled(spark, output).count() == 2


def test_schema_is_inferred_when_enabled(spark, csv_folder):
    loaded_df = load_labelled_csv(spark, csv_folder, infer=True)
    assert loaded_df.count() == 3
    assert {
        name: dtype
        for name, dtype in loaded_df.drop("line_id").dtypes
        if dtype != "string"
    } == {
        "time": "timestamp_ntz",
        "status": "int",
        "size": "bigint",
        "anomalous": "int",
    }


@pytest.mark.parametrize(
    "anomalies, warns", [(4, True), (5, False), (10, False), (11, True)]
)
def test_audit_warns_when_anomaly_rate_is_out_of_range(
    spark, tmp_path, caplog, anomalies, warns
):
    rows = [labelled(n, anomalous=int(n < anomalies)) for n in range(100)]
    labelled_table_audit(spark, write_table(tmp_path, "labelled_requests", rows))
    assert ("of the rows are anomalous" in caplog.text) == warns
