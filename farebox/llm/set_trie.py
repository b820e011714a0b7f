"""A trie of sorted sets for batched Jaccard similarity search.

Sets with a common prefix share a path, so that prefix's overlap with a probe is computed only once. A subtree is
pruned for a probe as soon as the upper bound on their overlap is too low to reach the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from farebox.llm.arrays import lengths_to_offsets

# Probes are batched so that the element-by-probe membership matrix has at most this many cells.
_TABLE_CELLS = 1 << 25


@dataclass
class _Node:
    """A trie node, with the elements on its incoming edge in ``edge``.

    ``remaining`` is the maximum number of further elements in any set of the subtree; ``least`` is the minimum set size.
    """

    edge: np.ndarray
    remaining: int
    least: int
    member: int | None = None
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """A trie of sets given as ascending arrays of element ranks. Sizes may also count omitted elements unique to a set."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        lengths = np.array([len(sets[i]) for i in order])
        sizes = sizes[order]
        prefix_lengths = np.array(
            [
                _common_prefix_length(sets[left], sets[right])
                for left, right in pairwise(order)
            ]
        )

        self._roots: list[_Node] = []
        stack = [(self._roots, 0, len(order), 0)] if order else []
        while stack:
            siblings, low, high, depth = stack.pop()
            end = (
                lengths[low]
                if high - low == 1
                else prefix_lengths[low : high - 1].min()
            )
            node = _Node(
                sets[order[low]][depth:end],
                int(lengths[low:high].max() - end),
                int(sizes[low:high].min()),
            )
            siblings.append(node)
            if high - low == 1:
                node.member = order[low]
            else:
                child_bounds = [
                    low,
                    *(
                        np.flatnonzero(prefix_lengths[low : high - 1] == end) + low + 1
                    ).tolist(),
                    high,
                ]
                stack += [
                    (node.children, start, stop, end)
                    for start, stop in pairwise(child_bounds)
                ]

    def similar(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        n_elements: int,
        threshold: Fraction,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) with Jaccard similarity of at least ``threshold``. Each pair appears once."""
        batch_size = max(_TABLE_CELLS // max(n_elements, 1), 1)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, matches in self._traverse(
                probes[batch], sizes[batch], n_elements, threshold
            ):
                yield set_id, matches + start

    def _traverse(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        n_elements: int,
        threshold: Fraction,
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_ids = np.arange(len(probes))
        lengths = [len(probe) for probe in probes]
        element_probe_ids = np.repeat(probe_ids, lengths)
        elements = np.concatenate(probes)
        membership = np.zeros((n_elements, len(probes)), bool)
        membership[elements, element_probe_ids] = True
        keys = element_probe_ids * n_elements + elements
        ends = lengths_to_offsets(lengths)[1:]

        stack = [
            (root, probe_ids, np.zeros(len(probes), np.int64), -1)
            for root in self._roots
        ]
        while stack:
            node, active_ids, overlap, rank = stack.pop()
            if len(node.edge):
                overlap, rank = (
                    overlap + membership[node.edge].sum(0)[active_ids],
                    node.edge[-1],
                )
            max_overlap = overlap
            if node.remaining:
                probe_remaining = ends[active_ids] - np.searchsorted(
                    keys, active_ids * n_elements + rank, "right"
                )
                max_overlap = overlap + np.minimum(probe_remaining, node.remaining)
            is_candidate = (
                max_overlap * threshold.denominator
                >= (sizes[active_ids] + node.least - max_overlap) * threshold.numerator
            )
            if is_candidate.any():
                active_ids, overlap = active_ids[is_candidate], overlap[is_candidate]
                if node.member is not None:
                    yield node.member, active_ids
                stack += [(child, active_ids, overlap, rank) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
