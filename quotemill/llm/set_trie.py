"""A trie of ordered sets for Jaccard similarity threshold search."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from quotemill.llm.batches import offsets

# Maximum cells in the (item, probe) membership matrix, which determines the probe batch size.
MAX_CELLS = 32 << 20


class _Node(NamedTuple):
    """A trie node. `items` labels its incoming edge, and `below` is its subtree's slice of the sorted sets.

    The first `ending` of these sets terminate at this node. `longest_rest` is the maximum number of
    remaining items in any of the subtree's sets, and `smallest` is their minimum size.
    """

    items: np.ndarray
    below: slice
    ending: int
    longest_rest: int
    smallest: int
    children: list["_Node"]


class SetTrie:
    """A path-compressed trie that stores each set as a path of ascending items.

    A set's size may exceed the number of its listed items, since items unique to one set need not be
    stored. Every set must list at least one item.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._items, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        paths = np.split(ranks, offsets(list(map(len, sets)))[1:-1])
        self._order = np.array(
            sorted(
                range(len(paths)),
                key=lambda index: paths[index].astype(">u4").tobytes(),
            )
        )
        self._paths, self._sizes = [paths[index] for index in self._order], sizes[
            self._order
        ]
        self._branches = self._grow()

    def search(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        percent: int,
        groups: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (stored set index, probe indices, overlaps) for matches with at least `percent` Jaccard similarity.

        The overlap along an edge is computed once for the whole subtree. A subtree is pruned for a probe as
        soon as either has too few remaining items to reach the required overlap.

        `groups` holds labels for the stored sets followed by the probes. If given, a probe also skips
        subtrees entirely within its own group. The caller may merge groups between yields.
        """
        batch_size = max(1, MAX_CELLS // len(self._items))
        for batch_start in range(0, len(probes), batch_size):
            membership, count_remaining = self._index(
                probes[batch_start : batch_start + batch_size]
            )
            probe_indices = np.arange(membership.shape[1])
            stack = [
                (node, probe_indices, np.zeros_like(probe_indices))
                for node in reversed(self._branches)
            ]
            while stack:
                node, active, overlaps = stack.pop()
                if (
                    groups is not None
                    and np.ptp(labels := groups[self._order[node.below]]) == 0
                ):
                    in_other_group = (
                        groups[len(self._order) + batch_start + active] != labels[0]
                    )
                    active, overlaps = active[in_other_group], overlaps[in_other_group]
                overlaps = overlaps + membership[node.items[:, None], active].sum(
                    axis=0
                )
                probe_sizes = sizes[batch_start + active]
                for position in range(node.below.start, node.below.start + node.ending):
                    is_similar = _meets_jaccard_threshold(
                        overlaps, probe_sizes + self._sizes[position], percent
                    )
                    if is_similar.any():
                        yield self._order[position], batch_start + active[
                            is_similar
                        ], overlaps[is_similar]
                if node.children and len(active):
                    max_overlaps = overlaps + np.minimum(
                        count_remaining(node.items[-1], active), node.longest_rest
                    )
                    can_match = _meets_jaccard_threshold(
                        max_overlaps, probe_sizes + node.smallest, percent
                    )
                    if can_match.any():
                        active, overlaps = active[can_match], overlaps[can_match]
                        stack += [
                            (child, active, overlaps)
                            for child in reversed(node.children)
                        ]

    def _grow(self) -> list[_Node]:
        """Build the trie and return the root's children.

        Paths are sorted, so the common prefix of a range is that of its first and last paths.
        """
        paths, branches = self._paths, []
        lengths = np.array(list(map(len, paths)))
        stack = [(branches, range(len(paths)), 0)]
        while stack:
            siblings, positions, depth = stack.pop()
            for _, group in groupby(
                positions, key=lambda position: paths[position][depth]
            ):
                members = list(group)
                subtree = slice(members[0], members[-1] + 1)
                prefix_length = _common_prefix_length(
                    paths[members[0]], paths[members[-1]]
                )
                n_terminal = int((lengths[subtree] == prefix_length).sum())
                items = paths[subtree.start][depth:prefix_length]
                node = _Node(
                    items,
                    subtree,
                    n_terminal,
                    lengths[subtree].max() - prefix_length,
                    self._sizes[subtree].min(),
                    [],
                )
                siblings.append(node)
                stack.append((node.children, members[n_terminal:], prefix_length))
        return branches

    def _index(self, probes: Sequence[np.ndarray]):
        """Return the (item, probe) membership matrix and a function counting each probe's trie items after a rank."""
        items = np.concatenate(probes)
        ranks = np.searchsorted(self._items, items).clip(max=len(self._items) - 1)
        in_trie = self._items[ranks] == items
        probe_indices = np.repeat(np.arange(len(probes)), list(map(len, probes)))[
            in_trie
        ]
        ranks = ranks[in_trie]
        membership = np.zeros((len(self._items), len(probes)), bool)
        membership[ranks, probe_indices] = True
        keys = probe_indices << 32 | ranks
        ends = np.cumsum(np.bincount(probe_indices, minlength=len(probes)))
        return membership, lambda rank, active: ends[active] - np.searchsorted(
            keys, active << 32 | rank, side="right"
        )


def _common_prefix_length(path: np.ndarray, other: np.ndarray) -> int:
    length = min(len(path), len(other))
    differences = np.flatnonzero(path[:length] != other[:length])
    return int(differences[0]) if len(differences) else length


def _meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether overlap / (summed sizes - overlap) is at least `percent` / 100, using integer arithmetic."""
    return (100 + percent) * overlaps >= percent * summed_sizes
