"""Read and write price histories as one CSV file per ticker.

Spark's CSV reader binds columns by position and does not preserve line order. Headers vary between these
files and later lines override earlier ones, so each file is read whole and parsed with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import parse_date
from quotemill.functions.numbers import any_null, parse_double, parse_long
from quotemill.schemas import BAR_KEY, VALUE_COLUMNS, PRICE_COLUMNS, TABLE_SCHEMAS
from quotemill.session import spread
from quotemill.sources import files
from quotemill.sources.tables import empty_dataframe

FILE_SUFFIX = "_historico.csv"

# History file columns in write order, each mapped to its CSV header and parser.
CSV_COLUMNS = {
    "trade_date": ("Date", parse_date),
    "open": ("Open", parse_double),
    "high": ("High", parse_double),
    "low": ("Low", parse_double),
    "close": ("Close", parse_double),
    "volume": ("Volume", parse_long),
    "dividends": ("Dividends", parse_double),
    "stock_splits": ("Stock Splits", parse_double),
}

_INDEX_COLUMNS = [f"{name}_at" for name in CSV_COLUMNS]
_STATE_COLUMNS = ("ticker", "broken", "last_date")

# File name escapes as (pattern, character, escape). They cover path separators, leading characters
# that hide a file from Spark, and percent signs that would be mistaken for an escape sequence.
_NAME_ESCAPES = [
    ("%(?=[0-9A-F]{2})", "%", "%25"),
    ("/", "/", "%2F"),
    (":", ":", "%3A"),
    (r"^\.", ".", "%2E"),
    ("^_", "_", "%5F"),
]


def read_history_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read history files as (`file_name`, `content`) rows. A missing folder yields an empty DataFrame."""
    if not files.exists(spark, folder):
        return empty_dataframe(spark, TABLE_SCHEMAS["history_files"])
    binary_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    file_name = _unescape_file_name(F.substring_index("path", "/", -1))
    text_files = binary_files.select(
        file_name.alias("file_name"), F.col("content").cast("string")
    )
    return text_files.filter(F.col("file_name").endswith(FILE_SUFFIX))


def write_history_files(history_files: DataFrame, folder: str) -> None:
    """Write (`file_name`, `content`) rows to `folder` as files that `read_history_folder` can read back."""
    files.write_files(
        history_files.withColumn("file_name", _escape_file_name(F.col("file_name"))),
        folder,
    )


def write_history_folder(bars: DataFrame, folder: str) -> None:
    """Overwrite the file of each ticker in `bars` with its bars in date order. Other files are left unchanged."""
    header = ",".join(header_name for header_name, _ in CSV_COLUMNS.values())
    line = F.concat_ws(
        ",",
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in CSV_COLUMNS),
    )
    # Lines start with an ISO date, so they sort chronologically. The list is bounded at one line per date.
    body = F.array_join(F.sort_array(F.collect_list(line)), "\n")
    content = F.concat(F.lit(f"{header}\n"), body, F.lit("\n"))
    history_files = (
        spread(bars, "ticker").groupBy("ticker").agg(content.alias("content"))
    )
    write_history_files(history_files.withColumn("file_name", _file_name()), folder)


def parse_history_files(history_files: DataFrame) -> DataFrame:
    """Parse each file into its `ticker`, `broken` flag, `last_date` and deduplicated `lines`.

    A file is broken if it has no date column or any data line lacks a valid date; its `last_date` and `lines`
    are null. Otherwise the last line for each date is kept. Each file is one row, so no shuffle is needed.
    """

    def parse_line_date(line: Column, number: Column) -> Column:
        # The date is usually the first field, which can be extracted without splitting the line.
        first_field = F.substring_index(F.rtrim(line, F.lit("\r")), ",", 1)
        date_index = F.col("trade_date_at")
        date = parse_date(
            F.when(date_index == 0, first_field).otherwise(
                F.get(_split_fields(line), date_index)
            )
        )
        return F.struct(
            date.alias("trade_date"), number.alias("number"), line.alias("line")
        )

    def is_last_for_date(line: Column, index: Column) -> Column:
        return ~line["trade_date"].eqNullSafe(F.get("lines", index + 1)["trade_date"])

    data_lines = F.filter(F.split("content", "\n"), _is_data_line)
    first_date, last_date = (
        F.try_element_at("lines", F.lit(index))["trade_date"] for index in (1, -1)
    )
    is_broken = (F.col("trade_date_at") < 0) | (
        (F.size("lines") > 0) & first_date.isNull()
    )
    return (
        _with_ticker(history_files)
        .withColumns(_header_indexes())
        .withColumn("lines", F.sort_array(F.transform(data_lines, parse_line_date)))
        .select(
            "ticker",
            is_broken.alias("broken"),
            F.when(~is_broken, last_date).alias("last_date"),
            F.when(~is_broken, F.filter("lines", is_last_for_date)).alias("lines"),
            *_INDEX_COLUMNS,
        )
    )


def extract_bars(parsed_files: DataFrame) -> DataFrame:
    """Explode `parse_history_files` output into one bar per line. Missing or malformed numbers become null."""
    # A non-outer explode makes Spark infer a non-empty filter, which would parse every file twice.
    lines = parsed_files.select(
        "ticker", *_INDEX_COLUMNS, F.inline_outer("lines")
    ).filter(F.col("trade_date").isNotNull())
    raw_values = {name: F.get("fields", F.col(f"{name}_at")) for name in VALUE_COLUMNS}
    values = (CSV_COLUMNS[name][1](F.col(name)).alias(name) for name in VALUE_COLUMNS)
    return (
        lines.withColumn("fields", _split_fields(F.col("line")))
        .withColumns(raw_values)
        .select(*BAR_KEY, *values)
    )


def parse_file_bars(history_files: DataFrame) -> DataFrame:
    """Parse one bar per ticker and date, keeping the last line for each date. Broken files are skipped."""
    return extract_bars(parse_history_files(history_files))


def get_file_states(history_files: DataFrame) -> DataFrame:
    """Return each file's `ticker`, `broken` flag and `last_date` (null for broken files)."""
    return parse_history_files(history_files).select(*_STATE_COLUMNS)


def get_folder_states(
    tickers: DataFrame, parsed_files: DataFrame, folder: str
) -> DataFrame:
    """Return the file state of each ticker, given the `parse_history_files` output for `folder`.

    Spark's scan skips zero-byte files. These count as broken rather than missing, so tickers absent
    from the scan are looked up by file name.
    """
    states = tickers.select("ticker").join(
        parsed_files.select(*_STATE_COLUMNS), "ticker", "left"
    )
    has_file = files.file_exists(
        tickers.sparkSession,
        folder,
        F.when(F.isnull("broken"), _escape_file_name(_file_name())),
    )
    return states.withColumn("broken", F.coalesce("broken", has_file))


def audit_files(history_files: DataFrame) -> DataFrame:
    """Return each file's load `status` (ok, empty or broken) and data quality metrics."""
    preceding_rows = (
        Window.partitionBy("ticker")
        .orderBy("line_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_out_of_order = F.col("trade_date") < F.max("trade_date").over(preceding_rows)
    data_line_count = F.count_if("is_data")
    return (
        _parse_lines(spread(_with_ticker(history_files), "ticker"))
        .withColumns(
            {
                "lacks_number": any_null(*PRICE_COLUMNS, "volume"),
                "steps_back": is_out_of_order,
            }
        )
        .groupBy("file_name", "ticker")
        .agg(
            F.when(_is_broken(), "broken")
            .when(data_line_count == 0, "empty")
            .otherwise("ok")
            .alias("status"),
            data_line_count.alias("data_lines"),
            (data_line_count - F.count("trade_date")).alias("bad_dates"),
            F.count_if(F.col("is_data") & F.col("lacks_number")).alias("bad_numbers"),
            (F.count("trade_date") - F.count_distinct("trade_date")).alias(
                "repeated_dates"
            ),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            (F.count_if("steps_back") == 0).alias("in_order"),
        )
    )


def _is_broken() -> Column:
    """Return an aggregate that is true if a file has no date column or any data line lacks a valid date."""
    return ~F.bool_or("has_dates") | (F.count_if("is_data") > F.count("trade_date"))


def _header_indexes() -> dict[str, Column]:
    """Return the zero-based header index of each declared column, or -1 if the column is missing."""
    header = F.split(F.regexp_extract("content", r"^([^\n]*?)\r?(\n|\z)", 1), ",")
    names = (name for name, _ in CSV_COLUMNS.values())
    return {
        column: (F.array_position(header, name) - 1).cast("int")
        for column, name in zip(_INDEX_COLUMNS, names)
    }


def _is_data_line(line: Column, number: Column) -> Column:
    return (number > 0) & line.rlike(r"\S")


def _split_fields(line: Column) -> Column:
    return F.split(F.rtrim(line, F.lit("\r")), ",")


def _parse_lines(history_files: DataFrame) -> DataFrame:
    """Parse each line into a typed row. Header and blank lines are kept so every file has at least one row."""
    lines = history_files.withColumns(_header_indexes()).select(
        "file_name",
        "ticker",
        *_INDEX_COLUMNS,
        F.posexplode(F.split("content", "\n")).alias("line_number", "line"),
    )
    is_data = _is_data_line(F.col("line"), F.col("line_number"))
    fields = F.when(is_data, _split_fields(F.col("line")))
    raw_values = {name: F.get("fields", F.col(f"{name}_at")) for name in CSV_COLUMNS}
    return (
        lines.withColumns({"is_data": is_data, "fields": fields})
        .withColumns(raw_values)
        .select(
            "file_name",
            "ticker",
            "line_number",
            "is_data",
            (F.col("trade_date_at") >= 0).alias("has_dates"),
            *(
                parse(F.col(name)).alias(name)
                for name, (_, parse) in CSV_COLUMNS.items()
            ),
        )
    )


def _file_name() -> Column:
    return F.concat("ticker", F.lit(FILE_SUFFIX))


def _with_ticker(history_files: DataFrame) -> DataFrame:
    return history_files.withColumn(
        "ticker", F.left("file_name", F.length("file_name") - len(FILE_SUFFIX))
    )


def _escape_file_name(file_name: Column) -> Column:
    for pattern, _, escape in _NAME_ESCAPES:
        file_name = F.regexp_replace(file_name, pattern, escape)
    return file_name


def _unescape_file_name(file_name: Column) -> Column:
    for _, character, escape in reversed(_NAME_ESCAPES):
        file_name = F.replace(file_name, F.lit(escape), F.lit(character))
    return file_name
