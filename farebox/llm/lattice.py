"""Compute word probabilities by marginalizing over all segmentations into subword pieces.

A word's lattice has a node at each byte boundary and an edge for each matching piece. Words are prefixed with a
space to match word-initial pieces. Every single byte is also a piece, so each word has at least one path.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from farebox.llm.arrays import byte_view, slice_by_bytes

_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class _LatticeEdges:
    """Lattice edges for a batch of words, in topologically sorted groups. End nodes are unique within a group."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    groups: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray

    def sweep(self, log_probs: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return each node's forward (word start to node) or backward (node to word end) log probability."""
        source = self.start
        target = self.end
        initial_nodes = self.first_nodes
        bounds = zip(self.groups[:-1].tolist(), self.groups[1:].tolist())
        if backward:
            source, target, initial_nodes, bounds = (
                target,
                source,
                self.last_nodes,
                reversed(list(bounds)),
            )
        totals = np.full(self.last_nodes[-1] + 1, -np.inf)
        weights = log_probs[self.piece]
        totals[initial_nodes] = 0.0
        for low, high in bounds:
            nodes = target[low:high]
            totals[nodes] = np.logaddexp(
                totals[nodes], totals[source[low:high]] + weights[low:high]
            )
        return totals


class Lattice:
    """A trie of subword pieces. ``prior`` holds their initial probabilities; all per-piece arrays share its order."""

    def __init__(self, weights: Mapping[bytes, float]):
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        self.pieces = [piece for piece in weights if piece and b" " not in piece[1:]]
        self.prior = np.array([weights[piece] for piece in self.pieces], float)
        self.prior /= self.prior.sum()

        nodes = {b"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def log_marginals(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's marginal probability, using the forward algorithm."""
        return np.concatenate(
            [
                [],
                *(
                    edges.sweep(log_probs)[edges.last_nodes]
                    for edges in self._lattices(words)
                ),
            ]
        )

    def expected_counts(
        self, words: pa.Array, word_freqs: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighted by ``word_freqs``, using the forward-backward algorithm."""
        counts, offset = np.zeros(len(self.pieces)), 0
        for edges in self._lattices(words):
            forward = edges.sweep(log_probs)
            backward = edges.sweep(log_probs, backward=True)
            log_joint = (
                forward[edges.start] + log_probs[edges.piece] + backward[edges.end]
            )
            edge_counts = (
                np.exp(log_joint - forward[edges.last_nodes][edges.word])
                * word_freqs[offset + edges.word]
            )
            counts += np.bincount(edges.piece, edge_counts, len(counts))
            offset += len(edges.last_nodes)
        return counts

    def _lattices(self, words: pa.Array) -> Iterator[_LatticeEdges]:
        prefixed = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
        return (
            self._edges(*byte_view(chunk))
            for chunk in slice_by_bytes(prefixed, _SLICE_BYTES)
            if len(chunk)
        )

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> _LatticeEdges:
        """Build edges by traversing the trie from all byte positions at once, never past the next word's space."""
        word_ids = np.arange(len(offsets) - 1)
        byte_to_word = np.repeat(word_ids, np.diff(offsets))
        depth = np.arange(len(data)) - offsets[byte_to_word]
        data = np.append(data, ord(" "))
        pos = np.argsort(depth, kind="stable")
        node = 0
        matches = []
        for length in count(1):
            node = self._steps.get_indexer(node * 256 + data[pos + length - 1]) + 1
            pos, node = pos[node > 0], node[node > 0]
            if not len(pos):
                break
            terminal = np.flatnonzero(self._piece_at[node] >= 0)
            matches.append(
                (
                    pos[terminal],
                    np.full(len(terminal), length),
                    self._piece_at[node[terminal]],
                )
            )

        pos, lengths, piece_ids = map(np.concatenate, zip(*matches))
        group_key = depth[pos] * length + lengths
        order = np.argsort(group_key, kind="stable")
        pos = pos[order]
        groups = np.flatnonzero(np.diff(group_key[order], prepend=-1, append=-1))
        start = pos + byte_to_word[pos]
        word_bounds = offsets[:-1] + word_ids, offsets[1:] + word_ids
        return _LatticeEdges(
            start,
            start + lengths[order],
            piece_ids[order],
            byte_to_word[pos],
            groups,
            *word_bounds
        )
