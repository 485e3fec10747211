"""Helpers for building small synthetic corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.corpus import CORPUS_SCHEMAS
from tests.helpers import make_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """
    text_hash finding line position high low size score kept reason script shard others row tokens template start
    width shape word bits key salt origin epoch load id label block n_words n_tokens n_dropped sections host site
""".split()

_SYLLABLES = (
    "ba co de fi gu ha jo ke li mo nu pa re si to vu wa ye zo ther ing ent".split()
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate `count` synthetic words. Different seeds produce no shared phrases."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    """Return the output of `generate_words` as one space-separated line."""
    return " ".join(generate_words(seed, count))


def split_words(value: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as the operators do."""
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def lower_ascii(value: str) -> str:
    """Lowercase ASCII letters only."""
    return value.encode().lower().decode()


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (assigned 0-based IDs), (id, text) pairs or dicts."""
    rows_with_ids = [
        row if isinstance(row, tuple | dict) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        row if isinstance(row, dict) else dict(zip(("doc_id", "text"), row))
        for row in rows_with_ids
    ]
    return make_df(spark, CORPUS_SCHEMAS["documents"], records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )
