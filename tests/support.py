"""Test helpers for building input tables and comparing results."""

import io
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from optionledger.plans.plain_sql import expand_named_queries, load_plain_sql
from optionledger.sources.inputs import SCHEMAS
from optionledger.sources.store import TableStore

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us"),
}

# Disable broadcast joins and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.crossJoin.enabled": "false",
}


def write_file(path: Path, table: str, rows) -> None:
    """Write tuples as a Parquet file with the schema of an input table."""
    fields = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_stored_column(table_dir: Path, column: str) -> list[list]:
    """Read a column of a stored table as one list per file, in write order."""
    return [
        pq.read_table(file)[column].to_pylist()
        for file in sorted(table_dir.glob("*.parquet"))
    ]


def write_tables(data_dir: Path, **rows) -> str:
    """Write the given rows to a data directory; all other input tables are written empty."""
    assert set(rows) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, rows.get(table, ()))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the tables in `data_dir`, expanding any named queries."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(expand_named_queries(sql))


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC."""
    return [
        tuple(map(_normalize_value, row.values())) for row in df.toArrow().to_pylist()
    ]


def evaluate(spark, schema: str, rows, *expressions) -> list[tuple]:
    """Evaluate column expressions on each row, preserving input order."""
    aliased = [
        expression.alias(f"_{index}") for index, expression in enumerate(expressions)
    ]
    return collect_rows(spark.createDataFrame(list(rows), schema).select(aliased))


def explain_plan(df, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def count_shuffles(df, column: str) -> int:
    """Count the shuffles in the physical plan whose input includes `column`."""
    return len(
        re.findall(rf"\) Exchange\nInput .*\b{column}#", explain_plan(df, "formatted"))
    )


def capture_writes(monkeypatch, table: str) -> list:
    """Return a list that captures every DataFrame subsequently written to `table`."""
    written_dfs = []

    def make_spy(write):
        def write_spy(store, name, rows, *args, **kwargs):
            if name == table:
                written_dfs.append(rows)
            return write(store, name, rows, *args, **kwargs)

        return write_spy

    for method in ("replace", "replace_parts", "append"):
        monkeypatch.setattr(TableStore, method, make_spy(getattr(TableStore, method)))
    return written_dfs


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Assert that rows are equal as multisets, comparing floats with relative tolerance `rel`."""
    actual, expected = (
        [tuple(map(_normalize_value, row)) for row in rows]
        for rows in (actual, expected)
    )
    if not any(isinstance(value, float) for row in expected for value in row):
        actual_counts = Counter(actual)
        expected_counts = Counter(expected)
        unexpected = list(actual_counts - expected_counts)[:3]
        missing = list(expected_counts - actual_counts)[:3]
        assert (
            not unexpected and not missing
        ), f"unexpected: {unexpected}, missing: {missing}"
        return
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_exact_match_key), sorted(expected, key=_exact_match_key)
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel) if isinstance(v, float) else v for v in expected_row
        )


def assert_matches_sql(result_df, job, data_dir: str) -> int:
    """Assert that a job's result matches its plain SQL equivalent and return the row count."""
    expected = run_sql(load_plain_sql(job), data_dir)
    assert result_df.columns == expected.columns
    rows = collect_rows(result_df)
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def run_checks_concurrently(request, check) -> dict:
    """Run `check` concurrently for the `name` of each selected test that uses this fixture.

    Query planning dominates on small tables, so this saves minutes. Returns futures keyed by name.
    """
    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return tuple(value) if isinstance(value, list) else value


def _exact_match_key(row: tuple) -> list[str]:
    exact_values = (
        value for value in row if value is not None and not isinstance(value, float)
    )
    return [
        f"{value:.9f}" if isinstance(value, Decimal) else repr(value)
        for value in exact_values
    ]
