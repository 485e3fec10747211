"""Reporting for input rows skipped by a job."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.session import unique_run_path
from quotemill.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def report_skipped_rows(
    rows: DataFrame, name: str, reports_dir: str | None = None
) -> DataFrame:
    """Save rows with a non-null `reason` as a table, log one warning per reason and return the saved rows.

    The first column identifies the skipped input. Without `reports_dir`, the table is written to the shared folder.
    """
    spark = rows.sparkSession
    path = f"{reports_dir}/{name}" if reports_dir else unique_run_path(spark, name)
    table = VersionedTable(spark, path, rows.schema.toDDL())
    skipped_rows = table.replace(rows.filter(F.col("reason").isNotNull()))
    reason_stats = skipped_rows.groupBy("reason").agg(
        F.count("*"), F.min(skipped_rows.columns[0])
    )
    for reason, count, example in sorted(reason_stats.collect()):
        logger.warning(
            "%s: %d with reason %s, such as %s; all are in %s",
            name,
            count,
            reason,
            example,
            path,
        )
    return skipped_rows
