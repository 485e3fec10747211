"""Helpers for building small test inputs and comparing results."""

import math
import os
import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.schemas import BAR_SCHEMA, TABLE_SCHEMAS
from quotemill.sources.tables import table_path

FIRST_DAY = date(2023, 1, 1)


def get_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def bar_date(bar_number: int) -> date:
    """Return the date for a 1-based bar number."""
    return FIRST_DAY + timedelta(days=bar_number - 1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dicts may omit null columns.

    `schema` is either a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from the same inputs as `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def make_bar_rows(closes, ticker: str = "A") -> list[tuple]:
    """Build fully populated bar rows on consecutive days from closing prices."""
    return [
        (ticker, bar_date(bar_number), close, close, close, close, 100, 0.0, 0.0)
        for bar_number, close in enumerate(closes, 1)
    ]


def make_bars_df(spark: SparkSession, closes=None, **closes_by_ticker) -> DataFrame:
    """Build a DataFrame of bars for one ticker, or for several passed as keyword arguments."""
    series = closes_by_ticker or {"A": closes}
    return make_df(
        spark,
        BAR_SCHEMA,
        [
            row
            for ticker, values in series.items()
            for row in make_bar_rows(values, ticker)
        ],
    )


def collect_dicts(result: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    """Collect all rows as dicts, sorted by the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls last."""
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns), *columns)]


def collect_column(df: DataFrame, column: str, order_by: str = "trade_date") -> list:
    """Collect the values of one column, sorted by `order_by`."""
    return [row[column] for row in collect_dicts(df, order_by)]


def plans(*dfs: DataFrame) -> str:
    """Return the physical plans as text, with expression IDs removed."""
    return re.sub(
        r"#\d+L?",
        "",
        "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs),
    )


def get_shuffled_columns(*dfs: DataFrame) -> set[str]:
    """Return the names of the input columns of every shuffle exchange in the plans."""
    explain = dfs[0].sparkSession._jvm.PythonSQLUtils.explainString
    formatted_plans = "\n".join(
        explain(df._jdf.queryExecution(), "formatted") for df in dfs
    )
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", formatted_plans))
        )
    )


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            if os.path.exists(table_path(data_dir, name)):
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    assert len(tables[0]) == len(tables[1])
    sort_fields = sorted(
        tables[0].schema, key=lambda field: pa.types.is_floating(field.type)
    )
    for actual_row, expected_row in zip(
        *(
            collect_dicts(table, *(field.name for field in sort_fields))
            for table in tables
        )
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other
