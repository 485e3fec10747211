"""Vectorized helpers that process a batch of texts within a task as flat NumPy and Arrow arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Target bytes of text per chunk, to bound task memory. A text is never split across chunks.
CHUNK_BYTES = 4 << 20

# Odd multipliers for two independent polynomial hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93


def map_text_batches(
    batch_fn: Callable[..., dict], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `batch_fn` to Arrow arrays of non-null texts and `extra_cols`, producing the columns of `schema`.

    For use in `select`. The result is a generator expression, so a downstream filter on its columns
    cannot make Spark evaluate the UDF twice.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_chunk(arrays: list[pa.Array]) -> pa.Array:
        columns = batch_fn(*arrays)
        values = [pa.array(columns[field.name]).cast(field.type) for field in fields]
        return pa.StructArray.from_arrays(values, fields=fields)

    @F.arrow_udf(return_type)
    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = iter_chunks(pc.binary_length(arrays[0]).to_numpy(), CHUNK_BYTES)
        return pa.concat_arrays(
            [process_chunk([array[chunk] for array in arrays]) for chunk in chunks]
        )

    return F.inline(F.array(process_batch(text, *extra_cols)))


def iter_chunks(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items. Only a slice's last item can take its total over `chunk_size`."""
    chunk_ids = offsets(sizes)[:-1] // chunk_size
    for start, stop in pairwise(
        [*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(sizes)]
    ):
        yield slice(start, stop)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    return pd.Series(keys).duplicated(keep=False).to_numpy()


def spans_to_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size `length` marking the positions covered by any of the half-open spans."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def count_pairs(
    groups: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, item) pairs of two index arrays, with their counts."""
    pairs, counts = np.unique(groups.astype(np.int64) << 32 | items, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split flat values into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their `offsets`."""
    joined = pc.binary_join(
        to_list_array([len(texts)], texts.cast(pa.large_binary())),
        pa.scalar(b"", pa.large_binary()),
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets(
        pc.binary_length(texts).to_numpy()
    )


class WordBatch:
    """The flattened, dictionary-encoded words of a batch of non-null texts.

    `ids` indexes the batch's `vocabulary`, `texts` holds each word's source text index, and `counts` holds
    each text's word count. Computations that depend only on the word run once per vocabulary entry.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(self.vocabulary).to_numpy() > 0)[ids]
        self.ids = ids[is_word]
        self.texts = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.texts, minlength=len(texts))

    def __len__(self) -> int:
        return len(self.ids)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.texts, word_values, len(self.counts))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of the `width`-word windows that do not cross a text boundary."""
        end_text_ids = self.texts[width - 1 :]
        return np.flatnonzero(self.texts[: len(end_text_ids)] == end_text_ids)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.ids]


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` positive powers of `base`, modulo 2 ** 64."""
    return np.cumprod(np.full(count, base, np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-mixed 64-bit hashes using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(FIRST_BASE)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int = FIRST_BASE
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each half-open span of word hashes. Cost is independent of span length."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * modular_powers(base, len(hashes)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * modular_powers(pow(base, -1, 2**64), len(hashes))[starts]
    )
