"""A conditional random field (CRF) over a forest, with exact inference by sum-product message passing.

Each node has one state. The edge from its parent has a log potential for each (parent state, node state) pair,
computed as the sum of the weights of the node's features. Roots have a virtual parent fixed in state 0.
"""

from dataclasses import dataclass

import numpy as np

from farebox.llm.adam import minimize

_PAIRWISE_PENALTY = 4


@dataclass(frozen=True)
class TreeCRF:
    weights: np.ndarray  # Indexed by (feature, parent state, node state)

    def edge_marginals(
        self, parent: np.ndarray, depth: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return each node's joint distribution over (parent state, node state). ``features`` has one row per slot."""
        potentials = sum(self.weights[slot] for slot in features)
        levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        n_states = self.weights.shape[-1]

        # Upward pass: marginalize out each node's state given its children's messages. The last row is the virtual parent.
        messages = np.zeros((len(parent) + 1, n_states))
        edge_probs = np.empty_like(potentials)
        for nodes in reversed(levels):
            scores = potentials[nodes] + messages[nodes, None, :]
            max_score = scores.max(2, keepdims=True)
            scores = np.exp(scores - max_score)
            normalizer = scores.sum(2, keepdims=True)
            edge_probs[nodes] = scores / normalizer
            np.add.at(
                messages, parent[nodes], (max_score + np.log(normalizer))[:, :, 0]
            )

        # Downward pass: convert conditionals to joint probabilities. The parent's belief summarizes the rest of the tree.
        beliefs = np.zeros_like(messages)
        beliefs[-1, 0] = 1.0
        for nodes in levels:
            edge_probs[nodes] *= beliefs[parent[nodes], :, None]
            beliefs[nodes] = edge_probs[nodes].sum(1)
        return edge_probs

    @classmethod
    def fit(
        cls,
        parent: np.ndarray,
        depth: np.ndarray,
        features: np.ndarray,
        states: np.ndarray,
        fixed_weights: np.ndarray,
        steps: int,
        penalty: float,
    ) -> "TreeCRF":
        """Maximize the log-likelihood of ``states`` with L2 regularization of strength ``penalty``.

        The gradient is the expected minus the observed feature counts. Each weight is the sum of a constant from
        ``fixed_weights``, which can forbid a state pair, a unary term for the node's state, and a more heavily
        regularized pairwise term. This lets what is learned for one parent state generalize to the others.
        """
        n_features, _, n_states = fixed_weights.shape
        unary = np.zeros((n_features, 1, n_states))
        pairwise = np.zeros((n_features, n_states, n_states))
        observed = np.zeros((len(parent), n_states, n_states))
        observed[np.arange(len(parent)), np.append(states, 0)[parent], states] = 1.0
        # Aggregate nodes with identical features first, then scatter the sums to the individual features.
        patterns, pattern_ids = np.unique(features, axis=1, return_inverse=True)

        def compute_gradients() -> list[np.ndarray]:
            expected = cls(fixed_weights + unary + pairwise).edge_marginals(
                parent, depth, features
            )
            residuals = (expected - observed).reshape(len(parent), -1)
            by_pattern = (
                np.tile(np.bincount(pattern_ids.ravel(), pair), len(patterns))
                for pair in residuals.T
            )
            by_feature = np.stack(
                [
                    np.bincount(patterns.ravel(), pair, n_features)
                    for pair in by_pattern
                ],
                axis=1,
            )
            by_feature = by_feature.reshape(pairwise.shape)
            return [
                by_feature.sum(1, keepdims=True) + penalty * unary,
                by_feature + _PAIRWISE_PENALTY * penalty * pairwise,
            ]

        minimize([unary, pairwise], compute_gradients, steps, rate=0.1)
        return cls(fixed_weights + unary + pairwise)
