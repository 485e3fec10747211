"""Count tokens and attribute them to the fields or sections of a text.

Each text is tokenised once in full, as it would be for training. Tokenising sections separately produces
different tokens at the boundaries, so the section counts would not sum to the text's total.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import to_list_array, offsets, map_text_batches
from quotemill.llm.corpus import columns_except, whole_text
from quotemill.llm.vocabularies import TokenSpans, Vocabulary

# Each rule maps the fraction of a token's characters before a boundary to the fraction attributed to that side.
ATTRIBUTION_RULES = {
    "first": np.ceil,
    "last": np.floor,
    "middle": lambda fraction: 1.0 * (fraction >= 0.5),
    "proportional": lambda fraction: fraction,
}

_RESULT_TYPES = {
    "n_tokens": "bigint",
    "n_crossing": "bigint",
    "unattributed_tokens": "double",
    "sections": "array<struct<name: string, start: bigint, stop: bigint, tokens: double>>",
}


class SectionLayout(NamedTuple):
    """A non-null `text` and its `sections`, an array of (`name`, `length`) structs contiguous from offset 0."""

    text: Column
    sections: Column


def layout_from_paragraphs(column: str = "text") -> SectionLayout:
    """Split a text into sections after each newline. The first is named `lead` and the rest `body`."""
    text = whole_text(column)

    def build_section(line: Column, position: Column) -> Column:
        name = F.when(position == 0, "lead").otherwise("body")
        return F.struct(name.alias("name"), (F.length(line) + 1).alias("length"))

    return SectionLayout(text, F.transform(F.split(text, "\n"), build_section))


def layout_from_columns(columns: Sequence[str], separator: str = "\n") -> SectionLayout:
    """Concatenate columns, treating nulls as empty. Each column and its trailing separator form one section."""
    sections = [
        F.struct(
            F.lit(name).alias("name"),
            (F.length(whole_text(name)) + len(separator)).alias("length"),
        )
        for name in columns
    ]
    return SectionLayout(
        F.concat_ws(separator, *map(whole_text, columns)), F.array(*sections)
    )


def attribute_tokens(
    df: DataFrame, layout: SectionLayout, vocabulary: Vocabulary, rule: str = "middle"
) -> DataFrame:
    """Add `n_tokens` and `sections`, with each section's character span and `tokens`, without a shuffle.

    A token spans every character whose bytes it overlaps. `n_crossing` counts tokens that cross a section end.
    `rule` assigns such a token to the section of its `first`, `last` or `middle` character (the earlier on a
    tie), or splits it by character count (`proportional`). Tokens after the last section are counted in
    `unattributed_tokens`, so the parts always sum to `n_tokens`.

    Sections are clipped to the text, null or negative lengths are treated as 0, and a null array has no sections.
    An empty text has no tokens. Rows are counted independently, including duplicates.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}")

    def tokenize_and_attribute(texts: pa.Array, sections: pa.ListArray) -> dict:
        return _attribute_batch(
            vocabulary.token_spans(texts), sections, ATTRIBUTION_RULES[rule]
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    return df.select(
        *columns_except(df, _RESULT_TYPES),
        map_text_batches(tokenize_and_attribute, schema, *layout),
    )


def _attribute_batch(tokens: TokenSpans, sections: pa.ListArray, rule) -> dict:
    n_texts = len(sections)
    section_counts = pc.list_value_length(sections).fill_null(0).to_numpy()
    text_indices = np.repeat(np.arange(n_texts), section_counts)
    flat_sections = sections.flatten()
    section_offsets = offsets(
        pc.struct_field(flat_sections, "length").fill_null(0).to_numpy().clip(min=0)
    )
    text_starts = tokens.text_characters[text_indices]
    text_lengths = np.diff(tokens.text_characters)[text_indices]
    base_offsets = section_offsets[offsets(section_counts)[text_indices]]
    starts = np.minimum(section_offsets[:-1] - base_offsets, text_lengths)
    stops = np.minimum(section_offsets[1:] - base_offsets, text_lengths)

    (start_token, start_fraction), (stop_token, stop_fraction) = _locate_boundaries(
        tokens, text_starts + starts
    ), _locate_boundaries(tokens, text_starts + stops)
    token_counts = (stop_token - start_token) + (
        rule(stop_fraction) - rule(start_fraction)
    )
    crossing_tokens = np.unique(stop_token[stop_fraction > 0])
    is_last_section = np.zeros(len(text_indices), bool)
    is_last_section[offsets(section_counts)[1:][section_counts > 0] - 1] = True
    attributed_counts = np.bincount(
        text_indices,
        is_last_section
        * (stop_token - tokens.text_tokens[text_indices] + rule(stop_fraction)),
        n_texts,
    )
    columns = [pc.struct_field(flat_sections, "name"), starts, stops, token_counts]
    return {
        "n_tokens": np.diff(tokens.text_tokens),
        "n_crossing": np.diff(np.searchsorted(crossing_tokens, tokens.text_tokens)),
        "unattributed_tokens": np.diff(tokens.text_tokens) - attributed_counts,
        "sections": to_list_array(
            section_counts,
            pa.StructArray.from_arrays(columns, ["name", "start", "stop", "tokens"]),
        ),
    }


def _locate_boundaries(
    tokens: TokenSpans, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of complete tokens and the fraction of the next token before each boundary (an interval join)."""
    token_indices = np.searchsorted(tokens.stops, boundaries, side="right")
    in_bounds = token_indices < len(tokens.stops)
    starts = tokens.starts[token_indices[in_bounds]]
    stops = tokens.stops[token_indices[in_bounds]]
    fractions = np.zeros(len(boundaries))
    fractions[in_bounds] = (boundaries[in_bounds] - starts).clip(min=0) / (
        stops - starts
    )
    return token_indices, fractions
