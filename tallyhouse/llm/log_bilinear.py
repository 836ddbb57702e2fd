"""A NumPy log-bilinear language model over a fixed vocabulary of symbols.

Context embeddings are projected linearly to a predicted vector, and each symbol is scored by its
dot product with that vector. Training uses noise-contrastive estimation (NCE), as in Mnih and Teh,
"A Fast and Simple Algorithm for Training Neural Probabilistic Language Models" (2012). The output
is a class-factored softmax, so exact normalization needs only two small matrix products.
"""

import math
from collections.abc import Iterable

import numpy as np

_NOISE_SAMPLES = 2
_NOISE_POOL_SIZE = 1 << 12
_LEARNING_RATE = 0.08
_MIN_STEPS = 64
_TOKEN_BATCH_SIZE = 4096


class LogBilinear:
    """Log-bilinear model over symbols indexed by descending frequency, given by `counts`.

    `weights` stacks the input embeddings, the symbol and class output embeddings, and the
    projection matrix. The last element of an output embedding is its bias, relative to the unigram
    distribution.
    """

    def __init__(
        self, counts: np.ndarray, context_size: int = 2, dimensions: int = 12
    ) -> None:
        self.context = context_size
        self._side = side = math.isqrt(len(counts) - 1) + 1
        self._symbols = side**2
        self._classes = 2 * side**2
        self._map = 2 * side**2 + side
        grid = np.pad(counts, (0, side**2 - len(counts))).reshape(side, side) + 1e-20
        self._class_prior = grid.sum(axis=1) / grid.sum()
        self._symbol_prior = grid / grid.sum(axis=1, keepdims=True)
        shape = self._map + context_size * dimensions, dimensions
        self.weights = np.random.default_rng(0).normal(0, 0.2, shape).astype(np.float32)
        self.weights[self._symbols : self._map] = 0

    def trained(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, int]:
        """Run an AdaGrad pass over (contexts, targets); return new weights and the target count."""
        weights = self.weights.copy()
        grad_sq_sum = np.full_like(self.weights, 0.1)
        n_targets = 0
        quantiles = (np.arange(_NOISE_POOL_SIZE) + 0.5) / _NOISE_POOL_SIZE
        priors = (*self._symbol_prior, self._class_prior)
        noise_pools = np.array(
            [np.searchsorted(np.cumsum(prior), quantiles) for prior in priors]
        )
        noise_pools += self._symbols + self._side * np.arange(self._side + 1)[:, None]
        for contexts, targets in examples:
            rng = np.random.default_rng(int(targets.sum()))
            min_steps = 1 if n_targets else min(_MIN_STEPS, len(targets))
            n_steps = max(len(targets) // _TOKEN_BATCH_SIZE, min_steps)
            for batch in np.array_split(rng.permutation(len(targets)), n_steps):
                output_indices = self._with_noise(
                    targets[batch], noise_pools.ravel(), rng
                )
                gradient = self._gradient(weights, contexts[batch], output_indices)
                grad_sq_sum += gradient**2
                weights += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
            n_targets += len(targets)
        return weights, n_targets

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, normalized over all symbols."""
        classes, positions = np.divmod(targets, self._side)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(self._side + 1))
        class_outputs = self._outputs(self._classes, self._class_prior)
        log_probs = np.empty(len(targets))
        for class_id, prior in enumerate(self._symbol_prior):
            symbol_outputs = self._outputs(self._symbols + class_id * self._side, prior)
            for start in range(
                bounds[class_id], bounds[class_id + 1], _TOKEN_BATCH_SIZE // 2
            ):
                batch = order[
                    start : min(start + _TOKEN_BATCH_SIZE // 2, bounds[class_id + 1])
                ]
                predictions = self._predict(self.weights, contexts[batch])[1].T
                log_probs[batch] = _log_softmax(class_outputs @ predictions, class_id)
                log_probs[batch] += _log_softmax(
                    symbol_outputs @ predictions, positions[batch]
                )
        return log_probs

    def _outputs(self, start_row: int, prior: np.ndarray) -> np.ndarray:
        outputs = self.weights[start_row : start_row + self._side].copy()
        outputs[:, -1] += np.log(prior)
        return outputs

    def _predict(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = weights.take(contexts, axis=0).reshape(len(contexts), -1)
        predictions = inputs @ weights[self._map :]
        predictions[:, -1] = 1
        return inputs, predictions

    def _with_noise(
        self, targets: np.ndarray, noise_pools: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return `weights` row indices of each target's class and symbol, then of their noise."""
        classes = targets // self._side
        draws = rng.integers(_NOISE_POOL_SIZE, size=(2, _NOISE_SAMPLES, len(targets)))
        noise = (
            noise_pools[draws[0] + _NOISE_POOL_SIZE * self._side],
            noise_pools[draws[1] + _NOISE_POOL_SIZE * classes],
        )
        return np.vstack((self._classes + classes, self._symbols + targets, *noise))

    def _gradient(
        self, weights: np.ndarray, contexts: np.ndarray, output_indices: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient for the true class and symbol against noise."""
        inputs, predictions = self._predict(weights, contexts)
        outputs = weights.take(output_indices, axis=0)
        logits = np.einsum("obd,bd->ob", outputs, predictions) - math.log(
            _NOISE_SAMPLES
        )
        errors = -0.5 - 0.5 * np.tanh(0.5 * logits)
        errors[:2] += 1
        pred_grad = np.einsum("ob,obd->bd", errors, outputs)
        pred_grad[:, -1] = 0
        input_grad = (weights[self._map :] @ pred_grad.T).reshape(
            self.context, -1, len(pred_grad)
        )
        rows = np.vstack((output_indices, contexts.T)).ravel()
        gradient = np.empty(weights.shape[::-1], np.float32)
        for dim, component in enumerate(np.ascontiguousarray(predictions.T)):
            contributions = np.vstack(
                (errors * component, input_grad[:, dim]), dtype=np.float64
            )
            gradient[dim] = np.bincount(rows, contributions.ravel(), len(weights))
        gradient[:, self._map :] = pred_grad.T @ inputs
        return np.ascontiguousarray(gradient.T)


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log-probability of the target row in each column."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
