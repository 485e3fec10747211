"""Strict JSON parsing that rejects truncated documents and trailing content."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "malformed"}

# Sentinel appended after the input. It is random so that the input cannot forge it.
_END_MARKER = secrets.token_hex(16)


def is_json_object(text: Column) -> Column:
    """Whether the text is exactly one well-formed JSON object. A bare NaN counts as a number."""
    return _parse_strict(text, "struct<unused: string>").isNotNull()


def parse_json_members(text: Column) -> Column:
    """Parse one JSON object into a map of keys to JSON text, preserving key order. Return null if malformed."""
    return _parse_strict(text, "map<string, string>")


def parse_json_object(text: Column, schema_ddl: str) -> Column:
    """Parse one JSON object using `schema_ddl`, returning null if malformed.

    The text is only parsed again if it does not match the schema.
    """
    schema = StructType.fromDDL(schema_ddl).simpleString()
    return F.coalesce(
        _parse_strict(text, schema),
        F.when(is_json_object(text), F.from_json(text, schema)),
    )


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse exactly one JSON value. `from_json` ignores trailing content, so parsing must reach an end marker."""
    wrapped = F.concat(
        F.lit('{"found":['), text, F.lit(f'],"marker":"{_END_MARKER}"}}')
    )
    parsed = F.from_json(
        wrapped, f"found array<{schema}>, marker string, malformed string", _OPTIONS
    )

    def extract_single_value(result: Column) -> Column:
        is_valid = (
            result["malformed"].isNull()
            & (result["marker"] == _END_MARKER)
            & (F.size(result["found"]) == 1)
        )
        return F.when(is_valid, F.get(result["found"], 0))

    # Bind the result to a lambda argument so the text is parsed once, however often the result is referenced.
    return F.transform(F.array(parsed), extract_single_value)[0]
