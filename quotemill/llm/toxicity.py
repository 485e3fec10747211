"""Score document toxicity with a recurrent network over sliding windows.

A document's score is its maximum window score, so one abusive passage is not diluted by a long text. Each
word has three inputs: a character n-gram embedding, a word embedding, and evidence features measuring its
overrepresentation in toxic training documents. Labels are per document, so training alternates between
selecting each document's highest-scoring window and fitting on those windows (multiple-instance learning).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import batches
from quotemill.llm.additive_model import sigmoid
from quotemill.llm.batches import (
    WordBatch,
    to_list_array,
    offsets,
    count_pairs,
    map_text_batches,
    is_run_start,
    get_utf8_buffers,
)
from quotemill.llm.corpus import whole_text
from quotemill.llm.labels import (
    sample_deterministically,
    join_sample_texts,
    clean_labels,
)
from quotemill.llm.recurrent import Adam, Weights, backward, forward, init_weights
from quotemill.session import checkpoint

_NGRAM_BUCKETS = 2**17
_EVIDENCE, _WORD_WIDTH, _GRAM_WIDTH = 2, 2, 4
_NGRAM_BYTES = 5
_DEDUP_SHINGLE_WORDS = 5
_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Network and training hyperparameters.

    Windows are `window` words long and start every `stride` words; the last is aligned to the end of the text.
    Whole texts are sampled for each label, up to `max_documents` and `max_bytes` per label.
    Training runs `passes` passes; each selects the most toxic windows and then trains on `steps` batches.
    """

    window: int = 128
    stride: int = 96
    hidden: int = 8
    max_documents: int = 3_000
    max_bytes: int = 8 << 20
    passes: int = 3
    steps: int = 60
    batch: int = 96
    learning_rate: float = 0.03
    embedding_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Network `weights` and input lookup tables. Model size is bounded by the training sample.

    `known` holds the sample's word hashes in ascending order. `evidence` and `word_vectors` have one row per
    hash, plus a final row for out-of-vocabulary words.
    """

    settings: ToxicitySettings
    weights: Weights
    known: np.ndarray
    evidence: np.ndarray
    word_vectors: np.ndarray
    gram_vectors: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model to the 0/1 `label_col` of `labels`, using a sample limited by `settings`.

    The sample is stratified by label and reweighted to the true class proportions. Labels with no matching
    document, a null id or value, or conflicting values are ignored, as are texts without words.
    With no training data, the model scores 0.5 for every text that has words.
    """
    if not 0 < settings.stride <= settings.window:
        raise ValueError(
            "The stride must lie between 1 and the window, or words would be skipped"
        )
    sizes_df = documents.groupBy("doc_id").agg(
        F.max(F.octet_length(whole_text())).alias("size")
    )
    labelled_df = checkpoint(clean_labels(labels, label_col).join(sizes_df, "doc_id"))
    sampled_rows = []
    for label in (0, 1):
        remaining_bytes = settings.max_bytes
        for row in sample_deterministically(
            labelled_df.filter(F.col("label") == label),
            settings.max_documents,
            settings.seed,
        ).collect():
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                sampled_rows.append(row.asDict())
    sampled_labels = pa.Table.from_pylist(
        sampled_rows, pa.schema({"doc_id": pa.int64(), "label": pa.float64()})
    )
    sample = (
        join_sample_texts(
            documents, documents.sparkSession.createDataFrame(sampled_labels)
        )
        .toArrow()
        .sort_by("doc_id")
    )
    toxic_fraction = labelled_df.agg(F.avg("label")).first()[0]
    return train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        toxic_fraction,
        settings,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `n_windows` and `worst_window`, the zero-based word offset of the most toxic window.

    The score depends only on the text, so duplicate rows get the same score. A text without words, including
    null or empty text, scores 0 and has a null `worst_window`. Ties resolve to the first window. No shuffle
    is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        return score_texts(texts, broadcast_model.value)

    scores = map_text_batches(
        score_batch, "score double, n_windows bigint, worst_window bigint", whole_text()
    )
    return documents.drop("score", "n_windows", "worst_window").select("*", scores)


def score_texts(texts: pa.Array, model: ToxicityModel) -> dict:
    """Compute the `score_toxicity` output columns for a batch of texts."""
    words = WordBatch(texts)
    encoded_words = _encode_words(*_hash_vocabulary(words.vocabulary), model.known)
    windows = _build_windows(words, model.settings)
    inputs = np.hstack(
        [model.evidence[encoded_words.entries], _embed_words(encoded_words, model)]
    )
    log_odds = _score_windows(
        model.weights,
        windows,
        lambda positions: inputs.take(words.ids[positions], axis=0),
    )
    top_windows = _argmax_per_text(windows, log_odds)
    scores = np.zeros(len(texts))
    starts = np.zeros(len(texts), np.int64)
    scores[windows.texts[top_windows]] = sigmoid(log_odds[top_windows].astype(float))
    starts[windows.texts[top_windows]] = windows.starts[top_windows]
    return {
        "score": scores,
        "n_windows": np.bincount(windows.texts, minlength=len(texts)),
        "worst_window": pa.array(
            starts - offsets(words.counts)[:-1], mask=words.counts == 0
        ),
    }


def train(
    texts: pa.Array,
    labels: np.ndarray,
    toxic_fraction: float,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Fit a model to labelled texts, giving the toxic class `toxic_fraction` of the total weight."""
    rng = np.random.default_rng(settings.seed)
    unique_indices = _deduplicate_by_minhash(WordBatch(texts), labels)
    words = WordBatch(texts.take(unique_indices))
    labels = labels[unique_indices].astype(np.int64)
    hashes, ngrams = _hash_vocabulary(words.vocabulary)
    vocab_hashes = np.unique(hashes)
    encoded_words = _encode_words(hashes, ngrams, vocab_hashes)
    windows = _build_windows(words, settings)
    evidence, leave_one_out_evidence = _compute_word_evidence(
        words, encoded_words.entries[words.ids], labels, len(vocab_hashes) + 1
    )
    model = ToxicityModel(
        settings,
        init_weights(
            _EVIDENCE + _WORD_WIDTH + _GRAM_WIDTH, settings.hidden, settings.window, rng
        ),
        vocab_hashes,
        evidence,
        np.zeros((len(evidence), _WORD_WIDTH), np.float32),
        np.zeros((_NGRAM_BUCKETS, _GRAM_WIDTH), np.float32),
    )
    if not len(words):
        model.weights["output"][:] = 0
        return model

    def score_training_windows() -> np.ndarray:
        embeddings = _embed_words(encoded_words, model)
        return _score_windows(
            model.weights,
            windows,
            lambda positions: np.dstack(
                [leave_one_out_evidence[positions], embeddings[words.ids[positions]]]
            ),
        )

    prefix_sums = np.concatenate(
        [[0], np.cumsum(np.maximum(leave_one_out_evidence[:, 1], 0) ** 4, dtype=float)]
    )
    initial_scores = (
        prefix_sums[windows.starts + windows.lengths] - prefix_sums[windows.starts]
    )
    optimiser = Adam(model.weights)
    lr_schedule = (
        np.linspace(1, 0.1, settings.passes * settings.steps)
        .reshape(settings.passes, -1)
        .tolist()
    )
    for pass_index, lr_scales in enumerate(lr_schedule):
        top_windows = _argmax_per_text(
            windows, score_training_windows() if pass_index else initial_scores
        )
        targets = labels[windows.texts[top_windows]]
        sampling_weights = 1 / np.bincount(targets)[targets]
        for lr_scale in lr_scales:
            batch_indices = rng.choice(
                len(top_windows),
                settings.batch,
                p=sampling_weights / sampling_weights.sum(),
            )
            positions, lengths = (
                _get_padded_positions(windows, top_windows[batch_indices]),
                windows.lengths[top_windows[batch_indices]],
            )
            loss_weights = (
                2
                * np.where(targets[batch_indices], toxic_fraction, 1 - toxic_fraction)
                / settings.batch
            )
            batch = _TrainingBatch(
                encoded_words.of(words.ids[positions]),
                leave_one_out_evidence[positions],
                lengths,
                targets[batch_indices],
                loss_weights,
            )
            _train_step(model, optimiser, batch, lr_scale)
    return model


class _Spelling(NamedTuple):
    """Encoded words: each word's row index in the model's lookup tables and its n-gram hash buckets."""

    entries: np.ndarray
    grams: pa.ListArray

    def of(self, ids: np.ndarray) -> "_Spelling":
        return _Spelling(self.entries[ids.ravel()], self.grams.take(ids.ravel()))


class _Windows(NamedTuple):
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class _TrainingBatch(NamedTuple):
    spelling: _Spelling
    evidence: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    importance: np.ndarray


def _deduplicate_by_minhash(words: WordBatch, labels: np.ndarray) -> np.ndarray:
    """Return the first text index per label and MinHash. Duplicates of a toxic text would make its rare words look toxic."""
    starts = words.window_starts(_DEDUP_SHINGLE_WORDS)
    min_hashes = ~np.arange(len(labels), dtype=np.uint64)
    np.minimum.at(
        min_hashes,
        words.texts[starts],
        batches.hash_spans(words.hashes(), starts, starts + _DEDUP_SHINGLE_WORDS),
    )
    return np.sort(
        np.unique(
            batches.mix64(min_hashes) + labels.astype(np.uint64), return_index=True
        )[1]
    )


def _hash_vocabulary(vocabulary: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return each word's hash and n-gram buckets after lowercasing, stripping punctuation and adding boundary markers."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[\pP\p{Sm}\p{Sc}]+", ""
    ).cast(pa.string())
    padding = _NGRAM_BYTES - 1
    data, byte_offsets = get_utf8_buffers(
        pc.binary_join_element_wise("<", normalised, ">" * padding, "")
    )
    starts = np.flatnonzero(data != ord(">"))
    ngram_counts = np.diff(byte_offsets) - padding
    hashes = batches.mix64(
        sum(data[starts + i].astype(np.int64) << 8 * i for i in range(_NGRAM_BYTES))
    )
    return np.add.reduceat(hashes, offsets(ngram_counts)[:-1]), to_list_array(
        ngram_counts, (hashes % _NGRAM_BUCKETS).astype(np.int32)
    )


def _encode_words(
    hashes: np.ndarray, ngrams: pa.ListArray, vocab_hashes: np.ndarray
) -> _Spelling:
    vocab_ids = np.searchsorted(vocab_hashes, hashes)
    in_vocab = np.append(vocab_hashes, np.uint64(0))[vocab_ids] == hashes
    return _Spelling(
        np.where(in_vocab, vocab_ids, len(vocab_hashes)).astype(np.int32), ngrams
    )


def _embed_words(encoded_words: _Spelling, model: ToxicityModel) -> np.ndarray:
    ngram_offsets = encoded_words.grams.offsets.to_numpy()
    ngram_vectors = model.gram_vectors.take(
        encoded_words.grams.flatten().to_numpy(), axis=0
    )
    subword_embeddings = (
        np.add.reduceat(ngram_vectors, ngram_offsets[:-1])
        / np.sqrt(np.diff(ngram_offsets), dtype=np.float32)[:, None]
    )
    return np.hstack([model.word_vectors[encoded_words.entries], subword_embeddings])


def _compute_word_evidence(
    words: WordBatch, vocab_ids: np.ndarray, labels: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute features from per-class document frequencies, for each vocabulary entry and each training word.

    The training features are leave-one-out: they exclude the word's own document. Otherwise rare words
    would leak the label, and the network would overfit to them.
    """
    text_indices, term_ids, _ = count_pairs(words.texts, vocab_ids)
    doc_freqs = np.array(
        [
            np.bincount(term_ids[labels[text_indices] == label], minlength=vocab_size)
            for label in (0, 1)
        ]
    )
    base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)

    def compute_features(n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        log_ratio = np.log((n_toxic + 2 * base_rate) / base_rate) - np.log(
            (n_clean + 2 * (1 - base_rate)) / (1 - base_rate)
        )
        z_score = (n_toxic - base_rate * (n_clean + n_toxic)) / np.sqrt(
            base_rate * (1 - base_rate) * (n_clean + n_toxic + 2)
        )
        return np.column_stack([log_ratio / 2, np.arcsinh(z_score / 3)]).astype(
            np.float32
        )

    leave_one_out = np.array(
        [
            compute_features(*np.maximum(doc_freqs - one_hot[:, None], 0))
            for one_hot in np.eye(2)
        ]
    )
    return compute_features(*doc_freqs), leave_one_out[labels[words.texts], vocab_ids]


def _build_windows(words: WordBatch, settings: ToxicitySettings) -> _Windows:
    max_starts = np.maximum(words.counts - settings.window, 0)
    window_counts = (words.counts > 0) * (1 + -(-max_starts // settings.stride))
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    relative_starts = np.minimum(
        (np.arange(len(text_indices)) - offsets(window_counts)[text_indices])
        * settings.stride,
        max_starts[text_indices],
    )
    return _Windows(
        text_indices,
        offsets(words.counts)[text_indices] + relative_starts,
        np.minimum(words.counts, settings.window)[text_indices],
    )


def _get_padded_positions(windows: _Windows, window_indices: np.ndarray) -> np.ndarray:
    """Return word positions with shape (step, window). Shorter windows are padded by repeating their last word."""
    lengths = windows.lengths[window_indices]
    return windows.starts[window_indices] + np.minimum(
        np.arange(lengths.max())[:, None], lengths - 1
    )


def _score_windows(weights: Weights, windows: _Windows, get_inputs) -> np.ndarray:
    """Return the log-odds of each window, batching windows of similar length together."""
    log_odds = np.empty(len(windows.starts), np.float32)
    order = np.argsort(windows.lengths, kind="stable")
    for start in range(0, len(order), _SCORING_BATCH_SIZE):
        batch_indices = order[start : start + _SCORING_BATCH_SIZE]
        log_odds[batch_indices] = forward(
            weights,
            get_inputs(_get_padded_positions(windows, batch_indices)),
            windows.lengths[batch_indices],
        ).log_odds
    return log_odds


def _argmax_per_text(windows: _Windows, scores: np.ndarray) -> np.ndarray:
    """Return the index of each text's highest-scoring window, taking the first on ties."""
    order = np.lexsort((-scores, windows.texts))
    return order[is_run_start(windows.texts[order])]


def _train_step(
    model: ToxicityModel, optimiser: Adam, batch: _TrainingBatch, lr_scale: float
) -> None:
    """Run one training step. Embeddings use plain SGD, so the vectors of rare words barely change."""
    embeddings = _embed_words(batch.spelling, model).reshape(
        *batch.evidence.shape[:2], -1
    )
    trace = forward(
        model.weights,
        np.dstack([batch.evidence, embeddings]),
        batch.lengths,
        remember=True,
    )
    logit_grads = (batch.importance * (sigmoid(trace.log_odds) - batch.labels)).astype(
        np.float32
    )
    weight_grads, input_grads = backward(model.weights, trace, logit_grads)
    optimiser.step(weight_grads, lr_scale * model.settings.learning_rate)

    updates = (
        -lr_scale
        * model.settings.embedding_rate
        * input_grads.reshape(-1, input_grads.shape[-1])
    )
    _, word_updates, subword_updates = np.split(
        updates, [_EVIDENCE, _EVIDENCE + _WORD_WIDTH], axis=1
    )
    ngram_counts = np.diff(batch.spelling.grams.offsets.to_numpy())
    ngram_updates = np.repeat(
        subword_updates / np.sqrt(ngram_counts, dtype=np.float32)[:, None],
        ngram_counts,
        axis=0,
    )
    np.add.at(model.word_vectors, batch.spelling.entries, word_updates)
    np.add.at(
        model.gram_vectors, batch.spelling.grams.flatten().to_numpy(), ngram_updates
    )
