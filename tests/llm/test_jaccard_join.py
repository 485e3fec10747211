"""Tests for the set trie and the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import set_trie
from quotemill.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.helpers import collect_tuples
from tests.llm.samples import (
    documents,
    lower_ascii,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)

small_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


def build_shingle_sets(rows, shingle_size: int) -> dict[int, frozenset]:
    shingle_sets = defaultdict(frozenset)
    for doc_id, doc_text in rows:
        words = split_words(lower_ascii(doc_text or ""))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] |= {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    return {
        doc_id: shingle_sets[doc_id] for doc_id in sorted(shingle_sets.keys() - {None})
    }


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def find_connected_components(
    shingle_sets: dict[int, frozenset], edges: list[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate (id, text) rows by repeatedly mutating earlier texts.

    This makes similar pairs form chains and puts many pairs near the similarity threshold.
    """
    rng, texts = random.Random(seed), []
    for cluster_id, (length, cluster_size) in enumerate(
        [(60, 90), (25, 40), (120, 30), (8, 15), (40, 2), (40, 1)]
    ):
        variants = [generate_words(cluster_id, length)]
        for _ in range(cluster_size - 1):
            words = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 1, 2])):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 1)] = (
                    rng.choice([[], ["x"], ["y"]]) or words[:1]
                )
            variants.append(words)
        texts += [
            " ".join(words + rng.choice([[], generate_words(99, 6)]))
            for words in variants
        ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
        "a a a",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@given(
    small_sets,
    small_sets,
    st.sampled_from([30, 50, 75, 100]),
    st.sampled_from([20, 1_000]),
)
@settings(deadline=None)
def test_trie_search_matches_brute_force(
    indexed_sets, probe_sets, threshold_percent, max_cells
):
    def to_arrays(sets):
        return [np.array(sorted(items)) for items, _ in sets], np.array(
            [len(items) + n_unshared for items, n_unshared in sets]
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_trie, "MAX_CELLS", max_cells)
        results = list(
            set_trie.SetTrie(*to_arrays(indexed_sets)).search(
                *to_arrays(probe_sets), threshold_percent
            )
        )
    assert sorted(
        (set_id, *hit) for set_id, *hits in results for hit in zip(*hits)
    ) == [
        (set_id, probe_id, len(items & probe_items))
        for set_id, (items, n_unshared) in enumerate(indexed_sets)
        for probe_id, (probe_items, n_probe_unshared) in enumerate(probe_sets)
        if 100 * len(items & probe_items)
        >= threshold_percent
        * (len(items | probe_items) + n_unshared + n_probe_unshared)
    ]


@pytest.mark.parametrize(
    ("percent", "block_shingles", "broadcast_limit"),
    [(85, 250_000, "10m"), (70, 2_000, "-1")],
)
def test_join_matches_brute_force(
    spark, configure, percent, block_shingles, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = generate_near_duplicates(percent)
    rows += [rows[0], (rows[1][0], "a second text under one id"), (None, rows[2][1])]
    shingle_sets = build_shingle_sets(rows, 4)
    edges = find_similar_pairs(shingle_sets, percent)
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, rows)),
        4,
        percent,
        block_shingles,
        shard_bytes=8_000,
    )
    assert collect_tuples(
        join.components(), "doc_id", "n_shingles", "component_id"
    ) == find_connected_components(shingle_sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    assert collect_tuples(join.link_counts(), "doc_id", "n_links") == [
        (doc_id, degrees[doc_id]) for doc_id in shingle_sets
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words(1, 23)
    join = JaccardJoin(
        documents(
            spark,
            [
                " ".join(doc_words)
                for doc_words in (words, words[:20], words[4:], words)
            ],
        ),
        4,
        85,
    )
    assert collect_tuples(join.links(), "doc_id", "other_id", "overlap", "jaccard") == [
        (0, 1, 17, 0.85)
    ]
    assert collect_tuples(join.members(), "doc_id", "representative") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
    ]


def test_deduplicates_large_cluster_to_one_row(spark):
    # These near-duplicates form 200 million similar pairs, far too many to enumerate.
    base_text = text(1, 40)
    long_text = text(2, 100_000)
    rows = [(10 + i, f"{base_text} v{i}") for i in range(20_000)]
    rows += [
        (1, long_text),
        (1, long_text),
        (2, f"new {long_text}"),
        (3, None),
        (4, ""),
        (None, base_text),
        (None, base_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for doc_id, in collect_tuples(deduped_df, "doc_id")] == [
        1,
        3,
        4,
        10,
        None,
        None,
    ]
