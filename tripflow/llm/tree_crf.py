"""A tree-structured conditional random field (CRF), with exact sum-product inference batched over many trees."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from tripflow.llm.batches import run_starts
from tripflow.llm.descent import adam

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.25


class Forest:
    """A batch of trees with nodes indexed in preorder. ``parents`` holds each node's parent index, or -1 for a root."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        depth_order = np.argsort(depths, kind="stable")
        self.parents = parents
        self.roots, *self.levels = np.split(
            depth_order, run_starts(depths[depth_order])[1:]
        )
        self.trees = np.cumsum(depths == 0) - 1

    def gather(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree using ``reducer``."""
        totals = values.copy()
        for level in reversed(self.levels):
            reducer.at(totals, self.parents[level], totals[level])
        return totals

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor (including itself) selected by ``mask``, falling back to its root."""
        ancestors = np.arange(len(mask))
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parents[level]]
            )
        return ancestors

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node of each tree, taking the first in preorder on ties."""
        max_nodes = np.flatnonzero(
            scores == np.maximum.reduceat(scores, self.roots)[self.trees]
        )
        return max_nodes[run_starts(self.trees[max_nodes])]


class Observations(NamedTuple):
    """CRF inputs: a forest with, for each node, a row of feature indices and the type of the edge to its parent."""

    forest: Forest
    features: np.ndarray
    feature_count: int
    edges: np.ndarray
    edge_count: int


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF with log potentials ``unary[feature, state]`` and ``pairwise[edge type, parent state, child state]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        observations: Observations,
        states: np.ndarray,
        state_count: int,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Maximise the log-likelihood of the labelled ``states``, minus ``l2_penalty`` times half the squared L2 norm."""
        children = np.flatnonzero(observations.forest.parents >= 0)
        parents = observations.forest.parents[children]
        one_hot_edges = np.eye(observations.edge_count)[observations.edges[children]]
        one_hot_states = np.eye(state_count)[states]
        one_hot_pairs = (
            one_hot_states[parents, :, None] * one_hot_states[children, None, :]
        )
        # There are few distinct feature rows, so aggregate the gradients per unique row first.
        unique_rows, row_indices = np.unique(
            observations.features, axis=0, return_inverse=True
        )
        unary_size = observations.feature_count * state_count

        def unpack(parameters: np.ndarray) -> Self:
            return cls(
                parameters[:unary_size].reshape(-1, state_count),
                parameters[unary_size:].reshape(-1, *[state_count] * 2),
            )

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            model = unpack(parameters)
            marginals, conditionals = model._sum_product(
                model.unary[unique_rows].sum(axis=1)[row_indices], observations
            )
            row_residuals = (
                np.bincount(row_indices, residual).repeat(unique_rows.shape[1])
                for residual in (marginals - one_hot_states).T
            )
            unary_gradient = np.column_stack(
                [
                    np.bincount(
                        unique_rows.ravel(), residual, observations.feature_count
                    )
                    for residual in row_residuals
                ]
            )
            pair_residuals = (
                marginals[parents, :, None] * conditionals[children] - one_hot_pairs
            )
            return (
                np.append(
                    unary_gradient,
                    np.einsum("ne,npc->epc", one_hot_edges, pair_residuals),
                )
                + l2_penalty * parameters
            )

        return unpack(
            adam(
                compute_gradient,
                np.zeros(unary_size + observations.edge_count * state_count**2),
                _TRAINING_STEPS,
                _LEARNING_RATE,
            )
        )

    def marginals(self, observations: Observations) -> np.ndarray:
        """Return the marginal probability of each state at each node."""
        return self._sum_product(
            self.unary[observations.features].sum(axis=1), observations
        )[0]

    def _sum_product(
        self, log_beliefs: np.ndarray, observations: Observations
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation and return the marginals and the conditionals P(node state | parent state).

        In the upward pass, each node sends its parent the likelihood of its subtree for each parent state. In the
        downward pass, that message is divided out of the parent's marginal to compute the node's marginal.
        """
        forest = observations.forest
        potentials = np.exp(self.pairwise)
        conditionals = np.empty((*log_beliefs.shape, log_beliefs.shape[1]))
        for level in reversed(forest.levels):
            joint = (
                potentials[observations.edges[level]]
                * _softmax(log_beliefs[level])[:, None, :]
            )
            message = np.einsum("npc->np", joint)
            conditionals[level] = joint / message[:, :, None]
            sibling_offsets = run_starts(forest.parents[level])
            log_beliefs[forest.parents[level[sibling_offsets]]] += np.add.reduceat(
                np.log(message), sibling_offsets
            )
        marginals = np.empty_like(log_beliefs)
        marginals[forest.roots] = _softmax(log_beliefs[forest.roots])
        for level in forest.levels:
            marginals[level] = np.einsum(
                "np,npc->nc", marginals[forest.parents[level]], conditionals[level]
            )
        return marginals, conditionals


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits_by_state = np.ascontiguousarray(logits.T)
    weights = np.exp(logits_by_state - logits_by_state.max(axis=0))
    return (weights / weights.sum(axis=0)).T
