"""Read and write the daily summary as a JSON object keyed by ticker."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import (
    parse_date,
    parse_timestamp_ntz,
    format_timestamp_ntz,
)
from quotemill.functions.numbers import parse_double, parse_long
from quotemill.functions.strict_json import is_json_object, parse_json_members
from quotemill.operators.ordering import with_global_row_number
from quotemill.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from quotemill.sources import files
from quotemill.sources.tables import empty_dataframe, read_table, table_path

logger = logging.getLogger(__name__)

# Schema of one summary record. Leaf fields are read as strings, so one invalid value does not affect the others.
# The company name is read as a variant to preserve its JSON type, since only strings are valid names.
RECORD_SCHEMA = """
    nome_empresa variant,
    data_analise string,
    ultima_cotacao struct<data: string, abertura: string, alta: string, baixa: string, fechamento: string,
                          volume: string>,
    sentimento_noticias string,
    previsoes_ia struct<proximo_dia: string, proxima_semana: string>
"""


def read_summary_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of archived summaries. Log a warning and return an empty DataFrame if it is missing."""
    if files.exists(spark, table_path(data_dir, "summary_files")):
        return read_table(spark, data_dir, "summary_files")
    logger.warning("There is no summary in %s. Run the daily analysis first.", data_dir)
    return empty_dataframe(spark, TABLE_SCHEMAS["summary_files"])


def parse_summaries(documents: DataFrame) -> DataFrame:
    """Parse each well-formed `body` into one typed record per entry, with its 1-based position in `pos`.

    Other input columns are passed through. Missing, unparseable and NaN values become null.
    """
    passthrough_cols = [name for name in documents.columns if name != "body"]
    # Spark quotes a bare NaN when it returns an entry's JSON text, which would make it a valid company name.
    body = F.regexp_replace(
        "body", r'("nome_empresa"\s*:\s*)[+-]?(NaN|Infinity|INF)', "$1null"
    )
    entries = documents.select(
        *passthrough_cols,
        F.posexplode(parse_json_members(body)).alias("pos", "ticker", "text"),
    )
    record = F.col("record")
    name = record["nome_empresa"]
    quote = record["ultima_cotacao"]
    forecast = record["previsoes_ia"]
    return entries.withColumn(
        "record", F.from_json("text", RECORD_SCHEMA, {"mode": "PERMISSIVE"})
    ).select(
        *passthrough_cols,
        "ticker",
        (F.col("pos") + 1).alias("pos"),
        F.when(F.schema_of_variant(name) == "STRING", name.cast("string")).alias(
            "name"
        ),
        parse_timestamp_ntz(record["data_analise"]).alias("analyzed_at"),
        parse_date(quote["data"]).alias("quote_date"),
        parse_double(quote["abertura"]).alias("open"),
        parse_double(quote["alta"]).alias("high"),
        parse_double(quote["baixa"]).alias("low"),
        parse_double(quote["fechamento"]).alias("close"),
        parse_long(quote["volume"]).alias("volume"),
        parse_double(record["sentimento_noticias"]).alias("sentiment"),
        parse_double(forecast["proximo_dia"]).alias("next_day"),
        parse_double(forecast["proxima_semana"]).alias("next_week"),
    )


def find_malformed_summaries(summary_files: DataFrame) -> DataFrame:
    """The `file_id` of every document that is not one well-formed JSON object, with that `reason`."""
    malformed = summary_files.filter(~is_json_object(F.col("body")))
    return malformed.select("file_id", F.lit("not_a_json_object").alias("reason"))


def write_summary_json(records: DataFrame, order: list[str], path: str) -> bool:
    """Overwrite the document with one entry per record, sorted by `order`.

    Return False and leave the file unchanged if there are no records.
    """
    last_ticker = records.agg(F.max_by("ticker", F.struct(*order, "ticker"))).first()[0]
    if last_ticker is None:
        return False
    comma = F.when(F.col("ticker") == last_ticker, "").otherwise(",")
    line = F.concat(
        F.lit("    "), F.regexp_extract(_record_to_json(), r"(?s)^\{(.*)\}\z", 1), comma
    )
    files.write_document(
        records.withColumn("line", line), [*order, "ticker"], path, "{\n", "}\n"
    )
    return True


def read_summary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a JSON document or JSON Lines file, with their position in `list_place`.

    Log a warning and return an empty DataFrame if the file is missing or malformed.
    """
    return _parse_ordered_records(_read_json_chunks(spark, path))


def write_json_parts(
    records: DataFrame, output_dir: str, order: Sequence[str] = ()
) -> None:
    """Write JSON Lines part files to a new directory, one object per ticker, without collecting the summary.

    If `order` is given, records are globally sorted across the part files in file name order.
    """
    (records.orderBy(*order, "ticker") if order else records).select(
        _record_to_json()
    ).write.text(output_dir)


def read_json_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records written by `write_json_parts`."""
    return parse_summaries(spark.read.schema("body string").text(input_dir)).drop("pos")


def read_ordered_json_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read sorted records written by `write_json_parts`, with their position in `list_place`."""
    part_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    lines = spark.read.text(input_dir).select(
        part_number,
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        "value",
    )
    return _parse_ordered_records(lines.toDF("part", "block", "piece", "body"))


def _parse_ordered_records(chunks: DataFrame) -> DataFrame:
    """Parse JSON objects into records, numbered in the sort order of the columns preceding `body`."""
    numbered = with_global_row_number(
        parse_summaries(chunks), [*chunks.columns[:-1], "pos"], "list_place"
    )
    return numbered.select("ticker", "list_place", *RECORD_FIELDS)


def _record_to_json() -> Column:
    record = F.struct(
        F.col("name").alias("nome_empresa"),
        format_timestamp_ntz(F.col("analyzed_at")).alias("data_analise"),
        F.struct(
            F.col("quote_date").cast("string").alias("data"),
            F.col("open").alias("abertura"),
            F.col("high").alias("alta"),
            F.col("low").alias("baixa"),
            F.col("close").alias("fechamento"),
            "volume",
        ).alias("ultima_cotacao"),
        F.col("sentiment").alias("sentimento_noticias"),
        F.struct(
            F.col("next_day").alias("proximo_dia"),
            F.col("next_week").alias("proxima_semana"),
        ).alias("previsoes_ia"),
    )
    return F.to_json(F.create_map("ticker", record), {"ignoreNullFields": "false"})


def _read_json_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the document as small JSON objects (`body`), with `block` and `piece` as sort keys.

    Consistently indented documents are split by entry and JSON Lines files by line, so both can be read
    in parallel. Any other layout is parsed as a single chunk.
    """
    if not files.exists(spark, path):
        logger.warning("There is no summary at %s. Run the daily analysis first.", path)
        return empty_dataframe(spark, "block bigint, piece bigint, body string")

    def read_chunks(**options) -> DataFrame:
        block_start = F.col("_metadata.file_block_start")
        chunk_id = F.monotonically_increasing_id()
        return (
            spark.read.text(path, **options)
            .select(block_start, chunk_id, "value")
            .toDF("block", "piece", "body")
        )

    text = F.col("body")
    is_root_start = text.rlike(r"^\{\r?\z")
    has_root_end = text.rlike(r"\n\}\s*\z")
    entry = F.concat(F.lit('{"'), F.regexp_replace(text, r",\r?\z", "}"))
    lines = read_chunks().filter(text.rlike(r"\S"))
    first_line = (
        lines.filter(~is_root_start)
        .select(F.regexp_extract(text, r'^([ \t]+)"', 1).alias("indent"))
        .first()
    )
    if first_line and first_line.indent:
        chunks = read_chunks(lineSep=f'\n{first_line.indent}"')
        is_splittable = (
            (F.count_if(is_root_start) == 1)
            & (F.count_if(has_root_end) == 1)
            & F.bool_and(is_root_start | is_json_object(entry))
        )
        if chunks.agg(is_splittable).first()[0]:
            return chunks.filter(~is_root_start).withColumn("body", entry)
    elif lines.agg(F.bool_and(is_json_object(text))).first()[0]:
        return lines
    document = read_chunks(wholetext=True).filter(is_json_object(text))
    if document.isEmpty():
        logger.warning("The summary at %s is not one well-formed JSON object.", path)
    return document
