"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logvigil.definitions import load_sql_definition
from logvigil.schemas import TABLE_SCHEMAS

NOON = datetime(2024, 3, 5, 12)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
}


def at(seconds=0.0):
    return NOON + timedelta(seconds=seconds)


def stamp(time=NOON, offset="+0330"):
    return f"{time:%d/%b/%Y:%H:%M:%S} {offset}"


def log_line(
    ip="192.0.2.1",
    time=None,
    request="GET /a HTTP/1.1",
    status=200,
    size=512,
    referrer="-",
    agent="agent/1",
    user="-",
):
    return f'{ip} - {user} [{time or stamp()}] "{request}" {status} {size} "{referrer}" "{agent}"'


def payload(**overrides):
    defaults = {
        "ip_address": "192.0.2.1",
        "date_time": stamp(),
        "request_type": "GET",
        "request_arg": "/a HTTP/1.1",
        "status_code": 200,
        "response_size": 512,
        "referrer": "-",
        "user_agent": "agent/1",
    }
    return json.dumps(defaults | overrides).encode()


def message(message_id, value, key=b"0", partition=0):
    return (
        message_id,
        "web",
        partition,
        key,
        value,
        at(message_id).replace(tzinfo=timezone.utc),
    )


def labelled(row_id, **overrides):
    defaults = {
        "ip": "192.0.2.1",
        "time": NOON,
        "method": "GET",
        "path": "/a",
        "status": 200,
        "size": 512,
        "referrer": "-",
        "user_agent": "agent/1",
        "anomalous": 0,
        "category": "not anomalous",
    }
    return row_id, *(defaults | overrides).values()


def write_table(folder, name, rows):
    """Append ``rows`` to a table in ``folder`` as a new Parquet file, and return the folder."""
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    table_path = Path(folder) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_path / "_new")
    (table_path / "_new").rename(
        table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
    )
    return str(folder)


def table_rows(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def write_log_table(folder, lines):
    return write_table(
        folder, "access_lines", [(n, "a.log", n, v) for n, v in enumerate(lines)]
    )


def remove_last_commit(output):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commit_dir in Path(output).glob("checkpoints/*/commits"):
        last_commit = max(
            commit_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def simulate_executor_loss(spark):
    """Invalidate all shuffle outputs and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def stored_rows(folder):
    """Count the rows in all Parquet files under a folder, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("part-*.parquet")
    )


def file_lines(folder):
    """Return the lines of each Spark part file, ordered by file name."""
    parts = sorted(Path(folder).glob("part-*"))
    return [part.read_text("utf-8").split("\n")[:-1] for part in parts]


def query(folder, sql):
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in (*TABLE_SCHEMAS, "documents", "benchmark", "embeddings"):
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return connection.sql(sql).to_arrow_table()


def physical_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def collect_sorted_tuples(df):
    return sorted(collect_tuples(df))


def assert_matches_definition(result, job, folder):
    """Assert that a job's schema and rows match its SQL definition, and return the row count."""
    return assert_matches_sql(result, load_sql_definition(job), folder)


def assert_matches_sql(result, sql, folder):
    actual = result.toArrow()
    expected = query(folder, sql)
    assert _normalised_schema(actual) == _normalised_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == [_approx_if_float(value) for value in expected_row]
    return actual.num_rows


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _normalised_schema(table):
    return [
        (f.name, "instant" if getattr(f.type, "tz", None) else f.type)
        for f in table.schema
    ]


def _sorted_rows(table):
    def sort_key(value):
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (0,)
        return 1, round(value, 9) if isinstance(value, float) else value

    rows = (list(row.values()) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def auc(labels, scores):
    """Compute the area under the ROC curve from pandas Series."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_matches_distribution(counts, expected):
    """Assert that observed counts are close to the expected counts, with no unexpected outcomes."""
    assert set(counts.keys()) <= set(expected)
    for outcome, mean in expected.items():
        assert abs(counts.get(outcome, 0) - mean) <= 6 * math.sqrt(mean) + 6, outcome


def assert_uniform(samples, outcomes):
    outcomes = set(outcomes)
    assert_matches_distribution(
        samples.value_counts(), dict.fromkeys(outcomes, len(samples) / len(outcomes))
    )
