"""A Bloom filter of bounded size for finding substrings that may match an arbitrarily large set of names."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words (32 MB). Beyond this, more names only raise the false positive rate.
MAX_WORDS = 2**22

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 19


class _SubstringHasher:
    """Polynomial hashes of arbitrary byte ranges in concatenated texts (Karp and Rabin, 1987)."""

    def __init__(self, texts: list[bytes]):
        self.data = b"".join(texts)
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        powers, self._unscale = (
            np.cumprod(np.full(len(self.data), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(np.frombuffer(self.data, np.uint8) * powers, out=self._sums[1:])

    def marks(
        self, starts: np.ndarray, stops: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each byte range to a filter word index and a mask of two bit positions in that word."""
        hashes = (self._sums[stops] - self._sums[starts]) * self._unscale[starts]
        hashes = (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)
        one = np.uint64(1)
        return (hashes >> 32) * np.uint64(num_words) >> 32, one << (
            hashes >> 26 & 63
        ) | one << (hashes >> 20 & 63)


@dataclass(frozen=True)
class NameBloomFilter:
    """A Bloom filter holding each name and its longest prefix whose byte length is a power of two."""

    bits: np.ndarray
    head_widths: list[int]

    def candidates(self, texts: list[bytes]) -> list[list[str]]:
        """Return all names found in each UTF-8 text, plus a few false positives."""
        chunk_ids = np.cumsum([len(text) for text in texts]) // _CHUNK_BYTES
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        return [
            sorted(matches)
            for start, stop in zip(boundaries, boundaries[1:])
            for matches in self._search(texts[start:stop])
        ]

    def _search(self, texts: list[bytes]) -> list[set[str]]:
        hasher = _SubstringHasher(texts)
        matches = [set() for _ in texts]

        def might_contain(starts: np.ndarray, length: int) -> np.ndarray:
            word_indices, masks = hasher.marks(starts, starts + length, len(self.bits))
            return self.bits[word_indices] & masks == masks

        for prefix_length in self.head_widths:
            starts = np.flatnonzero(
                might_contain(
                    np.arange(len(hasher.data) - prefix_length + 1), prefix_length
                )
            )
            text_indices = np.searchsorted(hasher.ends, starts, side="right")
            for length in range(prefix_length, 2 * prefix_length):
                in_bounds = starts + length <= hasher.ends[text_indices]
                starts, text_indices = starts[in_bounds], text_indices[in_bounds]
                hits = might_contain(starts, length)
                for start, text_index in zip(
                    starts[hits].tolist(), text_indices[hits].tolist()
                ):
                    matches[text_index].add(
                        hasher.data[start : start + length].decode(errors="ignore")
                    )
        return matches


def build_name_filter(names: DataFrame, max_words: int = MAX_WORDS) -> NameBloomFilter:
    """Build a Bloom filter from non-empty `name_key`s. Names are hashed on the executors and never collected."""
    prefix_exponent = F.length(F.bin(F.octet_length("name_key"))) - 1
    num_names, exponents = names.agg(
        F.count("*"), F.collect_set(prefix_exponent)
    ).first()
    num_words = min(max_words, 8 * num_names + 1)

    def hash_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hasher = _SubstringHasher(batch["name"].to_pylist())
            starts = np.append(0, hasher.ends)[:-1]
            for stops in (hasher.ends, starts + (1 << batch["head_bits"].to_numpy())):
                indices_and_masks = hasher.marks(starts, stops, num_words)
                yield pa.record_batch(
                    [values.view(np.int64) for values in indices_and_masks],
                    ["word", "bits"],
                )

    encoded = names.select(
        F.col("name_key").cast("binary").alias("name"),
        prefix_exponent.alias("head_bits"),
    )
    word_masks = (
        encoded.mapInArrow(hash_names, "word bigint, bits bigint")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bits = np.zeros(num_words, np.uint64)
    bits[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)
    return NameBloomFilter(bits, sorted(1 << exponent for exponent in exponents))
