"""Exact substring deduplication of a corpus using Aho-Corasick automata (1975).

1. Compute an anchor for each sliding window of words: the minimum hash of its n-grams. Identical windows
   have identical anchors, so only windows with a repeated anchor are duplicate candidates.
2. Count the candidates' fingerprints and send each confirmed duplicate window to one shard.
3. That shard merges windows that always occur together into a passage and extracts its text. Every
   occurrence of a duplicate window then lies within an occurrence of its passage.
4. Each shard compiles the passages it may contain into automata and scans its texts with them.
   Automaton size is bounded regardless of corpus size, and texts are only scanned within their own shard.
"""

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.llm import batches
from quotemill.llm.batches import (
    CHUNK_BYTES,
    WordBatch,
    spans_to_mask,
    to_list_array,
    offsets,
    hash_spans,
    is_run_start,
)
from quotemill.llm.corpus import WHITESPACE, columns_except, whole_text
from quotemill.llm.shards import (
    Shards,
    assign_buckets,
    unpack_corpus_counts,
    with_source_shard,
    pack_messages,
    get_source_shards,
    flatten_list_column,
)

WINDOW_WORDS = 35

# Longer passages are split into overlapping chunks of this many windows.
MAX_PASSAGE_WINDOWS = 512

# If a shard's passages exceed this many words, it compiles several automata sequentially.
AUTOMATON_WORDS = 400_000

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>"
_OCCURRENCE_SCHEMA = "places array<int>, counts array<bigint>, trails array<bigint>"


class RepeatedPassages:
    """Find and remove passages of at least `window` words that repeat within or across documents.

    Words are compared exactly, ignoring the whitespace between them. Each row is a separate text regardless
    of its id, so duplicate rows count as repeats. Texts shorter than the window have no passages.
    """

    def __init__(
        self,
        documents: DataFrame,
        window: int = WINDOW_WORDS,
        shard_bytes: int = CHUNK_BYTES,
    ):
        if window < 1:
            raise ValueError("The window must hold at least one word")
        passthrough_cols = columns_except(
            documents, StructType.fromDDL(_RESULT_SCHEMA).names
        )
        input_df = documents.select(
            whole_text().alias("text"), F.struct(*passthrough_cols).alias("others")
        )
        self._others = input_df.schema["others"]
        self._window = window
        self._shards = Shards(
            input_df, F.xxhash64("others.doc_id", "text"), shard_bytes
        )
        self._index = self._suspect_windows()
        self._passages = self._confirmed_passages()

    def passages(self) -> DataFrame:
        """Return each distinct `passage`, with words joined by single spaces, and its number of `occurrences`."""
        return self._passages.select("passage", "occurrences")

    def remove(self, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
        """Remove every occurrence of each repeated passage from `text`, including the first.

        Matches are computed on the original input, and all rows are returned. Each word is removed with its
        trailing whitespace, and null text becomes empty. `n_words` is the original word count, `n_removed`
        counts the removed words, and `removed_spans` holds their zero-based, half-open word ranges.
        """

        def deduplicate_shard(shard: pa.Table, passages: pa.Table) -> pa.Table:
            texts = shard["text"].combine_chunks()
            words = WordBatch(texts)
            is_removed = _mark_occurrences(
                words, WordBatch(passages["passage"].combine_chunks()), automaton_words
            )
            return pa.table(
                _remove_spans(texts, words, is_removed) | {"others": shard["others"]}
            )

        by_bucket = self._index.groupBy("bucket").cogroup(
            self._passages.groupBy("bucket")
        )
        routed_df = by_bucket.applyInArrow(
            _route_passages, "shard bigint, passage string"
        )
        schema = StructType.fromDDL(_RESULT_SCHEMA)
        deduplicated_df = self._shards.map_with(
            routed_df, deduplicate_shard, StructType([*schema, self._others])
        )
        return deduplicated_df.select("others.*", *schema.names)

    def _suspect_windows(self) -> DataFrame:
        """Index each shard's distinct candidate windows. One hash assigns the bucket; a second is the key within it."""
        window = self._window
        bucket_count = self._shards.count

        def count_anchors(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            words = _get_ordered_words(shard)
            anchors, _ = _select_anchors(
                words.hashes(), words.window_starts(window), window
            )
            return anchors, np.ones(len(anchors), np.int32)

        def index_candidates(shard: pa.Table, anchor_counts: pa.Table) -> pa.Table:
            words = _get_ordered_words(shard)
            hashes = words.hashes()
            starts = words.window_starts(window)
            in_other_shards = (unpack_corpus_counts(anchor_counts) > 1)[
                _select_anchors(hashes, starts, window)[1]
            ]
            buckets, fingerprints = _fingerprint_windows(
                hashes, starts, window, bucket_count
            )
            candidates = np.flatnonzero(
                in_other_shards | batches.is_duplicated(fingerprints)
            )
            candidates = candidates[np.argsort(fingerprints[candidates], kind="stable")]
            group_starts = np.flatnonzero(is_run_start(fingerprints[candidates]))
            position_hashes = _hash_positions(shard["shard"][0].as_py(), len(words))[
                starts[candidates]
            ]
            entries = pack_messages(
                "bucket",
                buckets[candidates[group_starts]],
                checks=fingerprints[candidates[group_starts]],
                places=starts[candidates[group_starts]].astype(np.int32),
                counts=np.diff(group_starts, append=len(candidates)),
                trails=np.add.reduceat(position_hashes, group_starts),
            )
            return with_source_shard(entries, shard)

        schema = (
            f"bucket bigint, checks array<bigint>, {_OCCURRENCE_SCHEMA}, shard bigint"
        )
        return self._shards.map_with(
            self._shards.count_fingerprints(count_anchors), index_candidates, schema
        )

    def _confirmed_passages(self) -> DataFrame:
        """Return each repeated passage, keyed by the `bucket` and fingerprint (`check`) of its first window."""
        window = self._window
        bucket_count = self._shards.count

        def extract_passages(shard: pa.Table, duplicate_windows: pa.Table) -> pa.Table:
            words = _get_ordered_words(shard)
            starts, window_counts, occurrences = _find_passage_spans(duplicate_windows)
            lengths = window_counts + window - 1
            positions = np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(
                lengths.sum()
            )
            passages = pc.binary_join(
                to_list_array(
                    lengths,
                    words.vocabulary.take(words.ids[positions]).cast(pa.string()),
                ),
                " ",
            )
            buckets, fingerprints = _fingerprint_windows(
                words.hashes(), starts, window, bucket_count
            )
            passages = passages.cast(shard["text"].type)
            return pa.table(
                {
                    "bucket": buckets,
                    "check": fingerprints,
                    "passage": passages,
                    "occurrences": occurrences,
                }
            )

        duplicates_df = self._index.groupBy("bucket").applyInArrow(
            _confirm_duplicates, f"shard bigint, {_OCCURRENCE_SCHEMA}"
        )
        schema = "bucket bigint, check bigint, passage string, occurrences bigint"
        return self._shards.map_with(duplicates_df, extract_passages, schema)


def _get_ordered_words(shard: pa.Table) -> WordBatch:
    """Tokenise a shard's texts in sorted order so that word positions are deterministic across passes."""
    return WordBatch(shard["text"].combine_chunks().sort())


def _select_anchors(
    hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct anchors in ascending order and the index of each window's anchor."""
    ngram_size = -(-window // 3)
    ngram_starts = np.arange(len(hashes) - ngram_size + 1)
    min_hashes = hash_spans(hashes, ngram_starts, ngram_starts + ngram_size)
    span, target_span = 1, window - ngram_size + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    is_new_anchor = is_run_start(min_hashes[starts])
    anchors, run_anchor_indices = np.unique(
        batches.mix64(min_hashes[starts[is_new_anchor]]), return_inverse=True
    )
    return anchors, run_anchor_indices[np.cumsum(is_new_anchor) - 1]


def _fingerprint_windows(
    hashes: np.ndarray, starts: np.ndarray, window: int, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    buckets = assign_buckets(hash_spans(hashes, starts, starts + window), bucket_count)
    return buckets, hash_spans(
        hashes, starts, starts + window, batches.SECOND_BASE
    ).view(np.int64)


def _hash_positions(shard_id: int, n_words: int) -> np.ndarray:
    """Hash word positions so that each hash equals the previous one times a constant.

    A window's position checksum (the `trails` column) is the sum of its occurrences' position hashes.
    If B's checksum equals A's times that constant, B occurs one word after every A and nowhere else.
    """
    return (
        (batches.mix64(np.array([shard_id])) | 1)
        * batches.modular_powers(batches.FIRST_BASE, n_words)
    ).view(np.int64)


def _confirm_duplicates(entries: pa.Table) -> pa.Table:
    """Aggregate a bucket's candidates by fingerprint and route each duplicate to the lowest shard id containing it."""
    entries = entries.sort_by("shard")
    fingerprints = flatten_list_column(entries, "checks")
    order = np.argsort(fingerprints, kind="stable")
    group_starts = np.flatnonzero(is_run_start(fingerprints[order]))
    counts, checksums = (
        np.add.reduceat(flatten_list_column(entries, name)[order], group_starts)
        for name in ("counts", "trails")
    )
    is_duplicate = counts > 1
    first_indices = order[group_starts[is_duplicate]]
    shard_ids = get_source_shards(entries, "checks")[first_indices]
    positions = flatten_list_column(entries, "places")[first_indices]
    return pack_messages(
        "shard",
        shard_ids,
        places=positions,
        counts=counts[is_duplicate],
        trails=checksums[is_duplicate],
    )


def _find_passage_spans(
    duplicate_windows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, window count and occurrence count of each passage in a shard."""
    order = np.argsort(flatten_list_column(duplicate_windows, "places"))
    positions, counts, checksums = (
        flatten_list_column(duplicate_windows, name)[order]
        for name in ("places", "counts", "trails")
    )
    checksums = checksums.view(np.uint64)
    extends_previous = np.zeros(len(positions), bool)
    extends_previous[1:] = (np.diff(positions) == 1) & (
        checksums[1:] == checksums[:-1] * np.uint64(batches.FIRST_BASE)
    )
    indices = np.arange(len(positions))
    passage_starts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * ~extends_previous))
        % MAX_PASSAGE_WINDOWS
        == 0
    )
    return (
        positions[passage_starts],
        np.diff(passage_starts, append=len(positions)),
        counts[passage_starts],
    )


def _route_passages(entries: pa.Table, passages: pa.Table) -> pa.Table:
    """Route each passage to the shards that contain its first window's fingerprint."""
    passage_indices = pc.index_in(
        pa.array(flatten_list_column(entries, "checks")),
        passages["check"].combine_chunks(),
    )
    shard_ids = pa.array(get_source_shards(entries, "checks")).filter(
        passage_indices.is_valid()
    )
    return pa.table(
        {
            "shard": shard_ids,
            "passage": passages["passage"].take(passage_indices.drop_null()),
        }
    )


def _mark_occurrences(
    words: WordBatch, passages: WordBatch, automaton_words: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by an occurrence of any passage.

    Each word is encoded as its id in the shard's vocabulary, using fixed-width base-64 digits with the first
    digit flagged. Matches are therefore exact and word-aligned, and their cost is independent of word length.
    """
    unknown_id = len(words.vocabulary)
    width = unknown_id.bit_length() // 6 + 1

    def encode_ids(ids: np.ndarray) -> str:
        digits = (ids[:, None] >> 6 * np.arange(width, dtype=np.int32) & 63).astype(
            np.uint8
        )
        digits[:, 0] += 64
        return (digits + 1).tobytes().decode("latin-1")

    shard_word_ids = (
        pc.index_in(passages.vocabulary, words.vocabulary)
        .fill_null(unknown_id)
        .to_numpy()
    )
    encoded_text = encode_ids(words.ids)
    patterns = encode_ids(shard_word_ids[passages.ids])
    pattern_offsets = width * offsets(passages.counts)
    is_matched = np.zeros(len(words), bool)
    for chunk in batches.iter_chunks(passages.counts, automaton_words):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, stop in zip(
            pattern_offsets[:-1][chunk].tolist(), pattern_offsets[1:][chunk].tolist()
        ):
            automaton.add_word(patterns[start:stop])
        automaton.make_automaton()
        last_positions, lengths = (
            np.fromiter(chain.from_iterable(automaton.iter(encoded_text)), np.int64)
            .reshape(-1, 2)
            .T
            // width
        )
        first_positions = last_positions - lengths + 1
        in_same_text = words.texts[first_positions] == words.texts[last_positions]
        is_matched |= spans_to_mask(
            first_positions[in_same_text], last_positions[in_same_text] + 1, len(words)
        )
    return is_matched


def _remove_spans(
    texts: pa.Array, words: WordBatch, is_removed: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    run_starts = np.flatnonzero(is_run_start(is_removed) | is_run_start(words.texts))
    starts = run_starts[is_removed[run_starts]]
    stops = np.append(run_starts, len(words))[1:][is_removed[run_starts]]
    text_indices = words.texts[starts]
    word_offsets = offsets(words.counts)[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - word_offsets, stops - word_offsets], ["start", "stop"]
    )

    data, byte_offsets = batches.get_utf8_buffers(texts)
    is_space = np.isin(np.arange(256), list(WHITESPACE.encode()))[data]
    follows_boundary = np.append(True, is_space)
    follows_boundary[byte_offsets] = True
    word_byte_offsets = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    byte_starts = word_byte_offsets[starts]
    byte_stops = np.minimum(word_byte_offsets[stops], byte_offsets[text_indices + 1])
    output_offsets = byte_offsets - offsets(
        np.bincount(text_indices, byte_stops - byte_starts, len(texts))
    )
    output_data = data[~spans_to_mask(byte_starts, byte_stops, len(data))]
    output_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(output_offsets), pa.py_buffer(output_data)
    )
    return {
        "text": output_texts.cast(texts.type),
        "n_words": words.counts,
        "n_removed": words.total(is_removed).astype(np.int64),
        "removed_spans": to_list_array(
            np.bincount(text_indices, minlength=len(texts)), spans
        ),
    }
