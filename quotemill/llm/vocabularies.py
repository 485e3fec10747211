"""Public tokenizer vocabularies, loaded on the driver and serialised to the executors with each task."""

import base64
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Encoding, Tokenizer

from quotemill.llm.batches import to_list_array, offsets, get_utf8_buffers

# Pre-tokenization regex for byte-level BPE. Merges never cross the boundaries between matches.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class TokenSpans(NamedTuple):
    """Character spans of tokens in concatenated texts, plus each text's token and character offsets."""

    starts: np.ndarray
    stops: np.ndarray
    text_tokens: np.ndarray
    text_characters: np.ndarray


class ByteBpeVocabulary:
    """Byte-level BPE loaded from a merge ranks file. Special token strings are encoded as ordinary text."""

    def __init__(self, path: Path):
        entries = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._word_end = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            path.stem,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"\n": self._word_end},
        )
        self._token_bytes = np.zeros(self._word_end, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.is_byte_fallback = np.zeros(self._word_end, bool)
        self.is_byte_fallback[
            [rank for token, rank in ranks.items() if _has_partial_character(token)]
        ] = True

    def token_spans(self, texts: pa.Array) -> TokenSpans:
        """Return the token spans of each text. The concatenated token bytes reproduce the texts exactly."""
        encoded = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts.to_pylist()
        ]
        token_byte_offsets = offsets(self._token_bytes[np.concatenate(encoded)])
        data, text_byte_offsets = get_utf8_buffers(texts)
        cumulative_chars = offsets(data & 0xC0 != 0x80)
        return TokenSpans(
            starts=cumulative_chars[token_byte_offsets[:-1] + 1] - 1,
            stops=cumulative_chars[token_byte_offsets[1:]],
            text_tokens=offsets(list(map(len, encoded))),
            text_characters=cumulative_chars[text_byte_offsets],
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token IDs of each word, encoded as if preceded by a space."""
        joined = "".join(f" {word}\n" for word in words)
        tokens = self._encoding.encode_to_numpy(joined, allowed_special="all")
        is_separator = tokens == self._word_end
        return to_list_array(
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            tokens[~is_separator].astype(np.int32),
        )


class SentencePieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, path: Path):
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=path.read_bytes()
        )
        self.is_byte_fallback = np.array(
            [self._model.is_byte(token_id) for token_id in range(len(self._model))]
        )

    def token_spans(self, texts: pa.Array) -> TokenSpans:
        """Return the token spans of each text. The model's dummy prefix space maps to the first character."""
        return _concat_token_spans(
            texts, lambda text: self._model.encode_as_offset_mapping(text)["offsets"]
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token IDs of each word, encoded as if preceded by a space."""
        return _to_token_list_array(
            self._model.encode(words, num_threads=1) if words else []
        )


class JsonVocabulary:
    """A `tokenizers` tokenizer without post-processing, padding or truncation. Special tokens are encoded as text."""

    def __init__(self, path: Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.post_processor = None
        decoded_tokens = (
            self._tokenizer.decode([token_id])
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        self.is_byte_fallback = np.array(
            ["\N{REPLACEMENT CHARACTER}" in token for token in decoded_tokens]
        )

    def token_spans(self, texts: pa.Array) -> TokenSpans:
        """Return the token spans of each text. No span covers characters the tokenizer drops, such as whitespace."""
        return _concat_token_spans(texts, lambda text: self._encode(text).offsets)

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token IDs of each word, encoded as if preceded by a space."""
        return _to_token_list_array([self._encode(f" {word}").ids for word in words])

    def _encode(self, text: str) -> Encoding:
        # This setting is lost when the tokenizer is serialised to the executors, so reapply it here.
        self._tokenizer.encode_special_tokens = True
        return self._tokenizer.encode(text, add_special_tokens=False)


Vocabulary = ByteBpeVocabulary | SentencePieceVocabulary | JsonVocabulary


def load_vocabulary(file_name: str, directory: str | None = None) -> Vocabulary:
    """Load a `.tiktoken`, `.model` or `.json` vocabulary from `directory`, which defaults to $TOKENIZER_DIR."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
    readers = {
        ".tiktoken": ByteBpeVocabulary,
        ".model": SentencePieceVocabulary,
        ".json": JsonVocabulary,
    }
    if path.suffix not in readers:
        raise ValueError(f"{file_name} must end in one of {', '.join(readers)}")
    return readers[path.suffix](path)


def _to_token_list_array(encoded: list[list[int]]) -> pa.ListArray:
    return to_list_array(
        list(map(len, encoded)), np.fromiter(chain.from_iterable(encoded), np.int32)
    )


def _concat_token_spans(
    texts: pa.Array, get_spans: Callable[[str], list[tuple[int, int]]]
) -> TokenSpans:
    """Concatenate the spans from `get_spans`, widening empty ones (e.g. for a UTF-8 lead byte) to one character."""
    spans_per_text = [
        np.fromiter(chain.from_iterable(get_spans(text)), np.int64)
        for text in texts.to_pylist()
    ]
    counts = [len(spans) // 2 for spans in spans_per_text]
    text_offsets = offsets(pc.utf8_length(texts).to_numpy())
    starts, stops = np.concatenate(spans_per_text).reshape(-1, 2).T + np.repeat(
        text_offsets[:-1], counts
    )
    starts = np.minimum(starts, np.repeat(text_offsets[1:], counts) - 1)
    return TokenSpans(
        starts, np.maximum(stops, starts + 1), offsets(counts), text_offsets
    )


def _has_partial_character(token: bytes) -> bool:
    return token.decode(errors="ignore").encode() != token
