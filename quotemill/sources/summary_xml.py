"""Read and write the daily summary as a single XML document or a directory of part files.

The single document has exactly one line per company, so it can be written and read in parallel as text.
Spark's XML source would read each file in a single task and write a root element per part file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import (
    parse_date,
    parse_timestamp_ntz,
    format_timestamp_ntz,
)
from quotemill.sources import files
from quotemill.sources.tables import empty_dataframe

# XML element names.
ROOT_TAG = "AnaliseAcoes"
COMPANY_TAG = "Empresa"
COMPANY_SCHEMA = """
    _ticker string,
    Nome string,
    DataAnalise string,
    UltimaCotacao struct<Data: string, Abertura: double, Alta: double, Baixa: double, Fechamento: double,
                         Volume: bigint>,
    SentimentoNoticias double,
    PrevisoesIA struct<proximo_dia: double, proxima_semana: double>
"""

_READ_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}
_FORBIDDEN_IN_XML = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def write_summary_xml(records: DataFrame, order: list[str], path: str) -> bool:
    """Overwrite the document with one element per record, sorted by `order`.

    Null fields and invalid XML characters are omitted. Return False and leave the file unchanged if
    there are no records.
    """
    if records.isEmpty():
        return False
    element = F.btrim(
        F.to_xml(_company_struct(), {"rowTag": COMPANY_TAG, "indent": ""}), F.lit("\n")
    )
    line = F.concat(F.lit("  "), F.replace(element, F.lit("\n"), F.lit("&#xa;")))
    header = f'<?xml version="1.0" encoding="UTF-8"?>\n<{ROOT_TAG}>\n'
    files.write_document(
        records.withColumn("line", line),
        [*order, "ticker"],
        path,
        header,
        f"</{ROOT_TAG}>\n",
    )
    return True


def read_summary_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `write_summary_xml`, or return an empty DataFrame if the file is missing."""
    lines = (
        spark.read.text(path)
        if files.exists(spark, path)
        else empty_dataframe(spark, "value string")
    )
    parsed = F.from_xml("value", COMPANY_SCHEMA, _READ_OPTIONS)
    return _parse_records(
        lines.filter(F.col("value").startswith(f"  <{COMPANY_TAG} ")).select(
            parsed.alias("company")
        )
    )


def write_xml_parts(records: DataFrame, output_dir: str) -> None:
    """Write one well-formed XML document per task to a new directory, without collecting the summary."""
    elements = records.select(_company_struct().alias("company")).select("company.*")
    elements.write.xml(output_dir, rootTag=ROOT_TAG, rowTag=COMPANY_TAG)


def read_xml_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from XML summaries in any layout, using one task per document."""
    elements = (
        spark.read.schema(COMPANY_SCHEMA)
        .options(**_READ_OPTIONS)
        .xml(input_dir, rowTag=COMPANY_TAG)
    )
    return _parse_records(elements.select(F.struct("*").alias("company")))


def _company_struct() -> Column:
    return F.struct(
        _strip_invalid_xml_chars("ticker").alias("_ticker"),
        _strip_invalid_xml_chars("name").alias("Nome"),
        format_timestamp_ntz(F.col("analyzed_at")).alias("DataAnalise"),
        F.struct(
            F.col("quote_date").cast("string").alias("Data"),
            F.col("open").alias("Abertura"),
            F.col("high").alias("Alta"),
            F.col("low").alias("Baixa"),
            F.col("close").alias("Fechamento"),
            F.col("volume").alias("Volume"),
        ).alias("UltimaCotacao"),
        F.col("sentiment").alias("SentimentoNoticias"),
        F.struct(
            F.col("next_day").alias("proximo_dia"),
            F.col("next_week").alias("proxima_semana"),
        ).alias("PrevisoesIA"),
    )


def _parse_records(companies: DataFrame) -> DataFrame:
    company = F.col("company")
    quote = company["UltimaCotacao"]
    forecast = company["PrevisoesIA"]
    return companies.select(
        company["_ticker"].alias("ticker"),
        company["Nome"].alias("name"),
        parse_timestamp_ntz(company["DataAnalise"]).alias("analyzed_at"),
        parse_date(quote["Data"]).alias("quote_date"),
        quote["Abertura"].alias("open"),
        quote["Alta"].alias("high"),
        quote["Baixa"].alias("low"),
        quote["Fechamento"].alias("close"),
        quote["Volume"].alias("volume"),
        company["SentimentoNoticias"].alias("sentiment"),
        forecast["proximo_dia"].alias("next_day"),
        forecast["proxima_semana"].alias("next_week"),
    )


def _strip_invalid_xml_chars(col_name: str) -> Column:
    return F.regexp_replace(col_name, _FORBIDDEN_IN_XML, "")
