"""A linear-chain conditional random field (Lafferty et al., 2001), vectorised over batches of sequences."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

from casaflow.llm.arrays import lengths_to_offsets

# A sequence of items, each represented by its feature names.
FeatureSequence = Sequence[Sequence[str]]


class _SequenceBatch:
    """A flattened batch of sequences. `steps[t]` holds the indices of all items at time step t."""

    def __init__(
        self, sequences: Sequence[FeatureSequence], feature_to_id: dict[str, int]
    ):
        lengths = np.array([len(sequence) for sequence in sequences], np.int64)
        self.offsets = lengths_to_offsets(lengths)
        self.lasts = self.offsets[1:][lengths > 0] - 1
        self.last_of_item = np.repeat(self.offsets[1:] - 1, lengths)
        starts_by_length = self.offsets[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.steps = [
            starts_by_length[:count] + step for step, count in enumerate(batch_sizes)
        ]
        feature_ids = [
            [feature_to_id[name] for name in item if name in feature_to_id]
            for item in chain(*sequences)
        ]
        self.items = np.repeat(
            np.arange(len(feature_ids)),
            np.array([len(ids) for ids in feature_ids], np.int64),
        )
        self.features = np.fromiter(chain.from_iterable(feature_ids), np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the emission score for each item and label."""
        return _sum_by_group(self.items, weights[self.features], self.offsets[-1])


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in rows.T]
    ).astype(np.float64)


def _forward_backward(
    batch: _SequenceBatch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm and return the summed log partition function, per-item label marginals,
    and expected transition counts."""
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for items in batch.steps[1:]:
        forward[items] += np.logaddexp.reduce(
            forward[items - 1, :, None] + transitions, axis=1
        )
    for items in batch.steps[:0:-1]:
        backward[items - 1] = np.logaddexp.reduce(
            transitions + (scores[items] + backward[items])[:, None], axis=2
        )
    log_totals = np.logaddexp.reduce(forward, axis=1)
    backward -= log_totals[batch.last_of_item, None]
    non_final_items = np.delete(np.arange(len(scores)), batch.lasts)
    pair_marginals = np.exp(
        forward[non_final_items, :, None]
        + transitions
        + (scores + backward)[non_final_items + 1, None]
    )
    return (
        log_totals[batch.lasts].sum(),
        np.exp(forward + backward),
        pair_marginals.sum(axis=0),
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iter: int,
):
    """Minimise a smooth, strictly convex function with L-BFGS."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    loss, gradient = objective(parameters)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient, gradient * np.abs(gradient).sum())
        )
        if step @ grad_diff <= 0:
            break
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(parameters + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        improvement, parameters, (loss, gradient) = (
            loss - trial[0],
            parameters + direction,
            trial,
        )
        if improvement < 1e-5 * loss:
            break
    return parameters


@dataclass(frozen=True)
class ChainModel:
    """Linear-chain CRF with feature-label weights and label transition weights. Labels are zero-based."""

    feature_numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        sequences: Sequence[FeatureSequence],
        labels: Sequence[Sequence[int]],
        n_labels: int = 2,
        l2_penalty: float = 0.3,
        max_iter: int = 100,
    ) -> "ChainModel":
        """Fit by maximising the conditional log-likelihood of the labels with L2 regularisation."""
        feature_names = sorted(
            {name for sequence in sequences for item in sequence for name in item}
        )
        feature_to_id = {name: index for index, name in enumerate(feature_names)}
        batch = _SequenceBatch(sequences, feature_to_id)

        def compute_counts(
            label_probs: np.ndarray, transition_counts: np.ndarray
        ) -> np.ndarray:
            return np.vstack(
                (
                    _sum_by_group(
                        batch.features, label_probs[batch.items], len(feature_names)
                    ),
                    transition_counts,
                )
            ).ravel()

        def split_parameters(parameters: np.ndarray) -> list[np.ndarray]:
            return np.split(parameters.reshape(-1, n_labels), [len(feature_names)])

        one_hot = np.eye(n_labels)[np.fromiter(chain.from_iterable(labels), np.int64)]
        non_final_items = np.delete(np.arange(len(one_hot)), batch.lasts)
        observed = compute_counts(
            one_hot, one_hot[non_final_items].T @ one_hot[non_final_items + 1]
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = split_parameters(parameters)
            log_partition, *expected = _forward_backward(
                batch, batch.scores(weights), transitions
            )
            loss = (
                log_partition
                - parameters @ observed
                + l2_penalty / 2 * parameters @ parameters
            )
            return loss, compute_counts(*expected) - observed + l2_penalty * parameters

        return cls(
            feature_to_id,
            *split_parameters(
                _minimise_lbfgs(objective, np.zeros(len(observed)), max_iter)
            ),
        )

    def decode(self, sequences: Sequence[FeatureSequence]) -> list[list[int]]:
        """Return each sequence's most probable labels using Viterbi decoding. Ties resolve to the lower label."""
        batch = _SequenceBatch(sequences, self.feature_numbers)
        best_scores = batch.scores(self.weights)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for items in batch.steps[1:]:
            path_scores = best_scores[items - 1, :, None] + self.transitions
            best_scores[items] += path_scores.max(axis=1)
            backpointers[items] = path_scores.argmax(axis=1)
        labels = best_scores.argmax(axis=1)
        for items in batch.steps[:0:-1]:
            labels[items - 1] = backpointers[items, labels[items]]
        return [labels[start:end].tolist() for start, end in pairwise(batch.offsets)]
