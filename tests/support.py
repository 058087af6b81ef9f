"""Test helpers for building input tables, injecting failures, and comparing results with SQL."""

import math
import os
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aneroid.schemas import INPUT_SCHEMAS, MEASUREMENT_TYPES
from aneroid.sources.feed import Feed
from aneroid.sources.files import Folder

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(minutes: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(minutes=minutes, **kwargs)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow. Missing columns are null, and measurements may be floats."""
    decimal_rows = [
        {
            name: (
                Decimal(str(value))
                if name in MEASUREMENT_TYPES and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        decimal_rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build an input DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_reading(
    id: int, created_at: datetime, temp=None, station_id: int = 1, **extra_columns
) -> dict:
    """Build a row of the readings table."""
    return dict(
        id=id,
        station_id=station_id,
        created_at=created_at,
        ds1820_temp=temp,
        **extra_columns,
    )


def make_payload(
    sensor_ord: int, temperature: float, humidity: float = 45.6, pressure: float = 1000
) -> str:
    """Build a synthetic payload in the given sensor's format."""
    payloads = {
        1: f"2d 00 4b 46 ff ff 02 10 19 : crc=19 YES\n2d 00 t={round(temperature * 1000)}\n",
        2: f"Humidity = {humidity:.2f} % Temperature = {temperature:.2f} *C\n",
        3: f'{{"temp": {temperature}, "pressure": {pressure}}}\n',
    }
    return payloads.get(sensor_ord, f"T={temperature}\n")


def make_cycle_attempts(
    cycle_id: int, *sensor_values: list, start: datetime = START, station_id: int = 1
) -> list[dict]:
    """Build a cycle's attempts, five seconds apart, from per-sensor temperatures or raw payloads."""
    return [
        dict(
            station_id=station_id,
            cycle_id=cycle_id,
            sensor_ord=sensor_ord,
            attempt_no=attempt_no,
            observed_at=start + timedelta(seconds=5 * attempt_no),
            received_at=start + timedelta(seconds=5 * attempt_no + 1),
            payload=(
                value
                if isinstance(value, str | None)
                else make_payload(sensor_ord, value)
            ),
        )
        for sensor_ord, values in enumerate(sensor_values, start=1)
        for attempt_no, value in enumerate(values, start=1)
    ]


def write_source_file(source_dir: Path, table: pa.Table) -> Feed:
    """Add a file to a streaming source, with an mtime one minute after the previous file's."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(table, source_dir / f"{file_index}.parquet")
    os.utime(source_dir / f"{file_index}.parquet", (at(file_index).timestamp(),) * 2)
    return Feed(str(source_dir), files_per_batch=1)


class InjectedFailure(Exception):
    pass


def run_with_failures_before_writes(job) -> None:
    """Retry ``job``, failing it before its 1st, 2nd, ... commit. Rerun it once after it succeeds."""
    original_publish = Folder.publish_text
    for allowed_writes in count():
        remaining = iter(range(allowed_writes))

        def publish_or_fail(*args, remaining=remaining):
            if next(remaining, None) is None:
                raise InjectedFailure
            original_publish(*args)

        try:
            with patch.object(Folder, "publish_text", publish_or_fail):
                job()
        except InjectedFailure:
            continue
        assert allowed_writes > 0
        return job()


def run_with_failures_after_writes(job) -> None:
    """Retry ``job`` until it succeeds, failing it after each table's first two writes."""
    original_publish = Folder.publish_text

    def publish_then_fail(folder, name, text):
        original_publish(folder, name, text)
        if int(name.split(".")[0]) <= 2:
            raise InjectedFailure("simulated crash")

    with patch.object(Folder, "publish_text", publish_then_fail):
        for failure_count in count():
            try:
                job()
                break
            except (InjectedFailure, StreamingQueryException) as error:
                assert "simulated crash" in str(error)
    assert failure_count > 0


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by a DataFrame's Parquet scans, before any downstream filter."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", False)
    try:
        (replanned_df := df.select("*")).collect()
    finally:
        conf.unset("spark.sql.adaptive.enabled")
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_shuffles_with_column(column: str, job) -> int:
    """Count the shuffles that include ``column`` in the query plans of a job's Parquet writes."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args):
        execution = writer._df._jdf.queryExecution()
        plans.append(
            writer._spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        )
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        job()
    assert plans
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "".join(plans)))


def _plain(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [_plain(value) for value in column.to_pylist()] for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return repr(exact_values), [
        (1, 0) if value is None else (0, value) for value in row
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and normalising timestamps to UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as tuples, with timestamps normalised to UTC."""
    return _to_tuples(run_sql(sql, data_dir))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding errors."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _kinds(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    assert _kinds(actual) == _kinds(expected), f"{_kinds(actual)} != {_kinds(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
