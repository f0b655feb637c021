"""A small NumPy neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed through one hidden layer. The output is factored as
P(class) * P(token | class), which is an exact distribution over the whole vocabulary at a fraction
of the cost of a full softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

Parameters = dict[str, np.ndarray]
_Gradients = tuple[str, slice | np.ndarray, np.ndarray]

# Softmax denominators between this value and its reciprocal are safe in float32 without
# subtracting the maximum logit.
_SAFE_TOTAL = 1e25

# Compute gradients in cache-sized chunks, since memory access costs more than the arithmetic.
_SLOPES_AT_ONCE = 2**15
_SCORED_AT_ONCE = 2_048

# Rows per matrix multiplication tile, small enough for BLAS to skip repacking.
_TILE = 128

_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-token model with a class-factored softmax.

    Class `c` contains the token IDs from `class_bounds[c]` up to `class_bounds[c + 1]`.

    A window is a row of token IDs whose center token is masked. The ID after the last token pads
    both ends of a text. Higher IDs are token variants with their own embeddings; `outputs` maps
    each ID to the token it is predicted as.

    The output layers, `classes` and `tokens`, have one row per output: its weights, then its bias.
    """

    class_bounds: np.ndarray
    outputs: np.ndarray
    parameters: Parameters

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        reach: int,
        embedding: int,
        hidden: int,
        seed: int,
        variants: Sequence[int] = (),
    ) -> WindowNetwork:
        """Initialize a network that predicts the unigram distribution given by `counts`.

        `counts` must be positive and in descending order. Classes are balanced by the sum of the
        square roots of their counts, which keeps classes of frequent tokens small. `variants`
        holds the base token ID of each variant.
        """
        sqrt_cumsum = np.cumsum(np.sqrt(counts))
        cutoffs = np.linspace(0, sqrt_cumsum[-1], int(np.sqrt(len(counts) / 2)) + 2)
        bounds = np.unique(sqrt_cumsum.searchsorted(cutoffs, "right"))
        rng = np.random.default_rng(seed)
        input_dim = 2 * reach * embedding
        outputs = np.append(np.arange(len(counts) + 1), variants).astype(np.intp)
        class_counts = np.add.reduceat(counts, bounds[:-1])
        pad_width = ((0, 0), (hidden, 0))
        parameters = {
            "embeddings": rng.normal(0, 0.1, (len(outputs), embedding)),
            "hidden": rng.normal(0, input_dim**-0.5, (input_dim, hidden)),
            "classes": np.pad(np.log(class_counts)[:, None], pad_width),
            "tokens": np.pad(np.log(counts)[:, None], pad_width),
        }
        parameters = {
            name: param.astype(np.float32) for name, param in parameters.items()
        }
        return cls(bounds, outputs, parameters)

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self.parameters.values()])

    def with_flat(self, vector: np.ndarray) -> WindowNetwork:
        """Return a network of the same shape whose parameters are views of `vector`."""
        shapes = {name: param.shape for name, param in self.parameters.items()}
        parts = np.split(
            vector, np.cumsum([param.size for param in self.parameters.values()])[:-1]
        )
        views = {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }
        return WindowNetwork(self.class_bounds, self.outputs, views)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each window's center token, given its context."""
        return _Layers(self).log_probabilities(windows)

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, ordered as in `flat`."""
        gradient = _Layers(self.with_flat(np.zeros_like(self.flat())))
        for name, rows, grads in _Layers(self).slopes(windows, 1 / len(windows)):
            gradient.weights[name][rows] = grads
        return gradient.flat()


@dataclass(frozen=True)
class _Batch:
    """Windows sorted by target class, with each window's original index, context tokens, target
    class and target index within that class."""

    order: np.ndarray
    context: np.ndarray
    classes: np.ndarray
    places: np.ndarray

    def __getitem__(self, rows: slice) -> _Batch:
        return _Batch(
            self.order[rows], self.context[rows], self.classes[rows], self.places[rows]
        )


class _Workspace:
    """Reusable buffers sized in whole tiles. Rows past the end of a batch hold stale values."""

    def __init__(self, num_tiles: int, weights: Parameters):
        (input_dim, hidden_dim), num_classes = (
            weights["hidden"].shape,
            weights["classes"].shape[1],
        )
        self.inputs, self.hidden, self.to_hidden, self.from_tokens, self.classes = (
            _aligned_copy(np.zeros((num_tiles * _TILE, width), weights["hidden"].dtype))
            for width in (
                input_dim,
                hidden_dim + 1,
                hidden_dim,
                hidden_dim,
                num_classes,
            )
        )
        self.tiles, self.starts = num_tiles, np.arange(
            0, self.classes.size, num_classes
        )


class _Layers:
    """A copy of a network's `weights` in a compute-friendly layout, with its working buffers.

    The output layers have one column per output, and `tokens` stores one such matrix per class
    contiguously. Logits are then plain matrix products, which are the fastest at these sizes.
    """

    def __init__(self, network: WindowNetwork):
        params = network.parameters
        bounds = network.class_bounds
        by_class = [block.T for block in np.split(params["tokens"], bounds[1:-1])]
        transposed = {
            "classes": params["classes"].T,
            "tokens": np.concatenate(by_class, None),
        }
        self.weights = {
            name: _aligned_copy(param) for name, param in (params | transposed).items()
        }
        self._offsets = (bounds * params["tokens"].shape[1]).tolist()
        parts = np.split(self.weights["tokens"], self._offsets[1:-1])
        self._tokens = [
            part.reshape(block.shape) for part, block in zip(parts, by_class)
        ]
        self._sizes = np.diff(bounds)
        self._classes = (bounds.searchsorted(network.outputs, "right") - 1).astype(
            np.uint16
        )
        self._places = (network.outputs - bounds[self._classes]).astype(np.int32)
        self._room = _Workspace(0, self.weights)
        self._runs = list(self._plan_runs())

    def flat(self) -> np.ndarray:
        """Flatten all weights, ordered as in `WindowNetwork.flat`."""
        token_weights = np.concatenate([block.T for block in self._tokens])
        params = self.weights | {
            "classes": self.weights["classes"].T,
            "tokens": token_weights,
        }
        return np.concatenate([param.ravel() for param in params.values()])

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each window's center token."""
        full_batch = self._by_class(windows)
        log_probs = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _SCORED_AT_ONCE):
            batch = full_batch[start : start + _SCORED_AT_ONCE]
            classes = self._choose_classes(batch)
            tokens = self._choose_tokens(batch)[0]
            log_probs[batch.order] = (
                classes.log_probabilities() + tokens.log_probabilities()
            )
        return log_probs

    def slopes(self, windows: np.ndarray, loss_scale: float) -> Iterator[_Gradients]:
        """Yield the gradient of `loss_scale` times the summed negative log-likelihood in chunks.

        Each chunk holds a key of `weights`, row indices and the gradients of those rows, and is
        only valid until the next chunk is requested.

        Omitted rows have zero gradient. A chunk's weights are not read again, so the caller can
        update them immediately, while they are still in the CPU cache.
        """
        batch = self._by_class(windows)
        self._choose_classes(batch).to_errors(loss_scale)
        buffers, weights = self._room, self.weights
        buffers.classes[len(windows) :] = buffers.from_tokens[len(windows) :] = 0
        _tiled_matmul(
            buffers.classes, _aligned_copy(weights["classes"][:-1].T), buffers.to_hidden
        )
        yield "classes", slice(None), _outer_sum(buffers.hidden, buffers.classes)

        token_softmaxes, blocks = self._choose_tokens(batch)
        token_softmaxes.to_errors(loss_scale)
        for chunk_slice, chunk_grads, chunk_classes in self._runs:
            for class_id, transposed_weights, weight_grads in chunk_classes:
                if class_id in blocks:
                    rows, hidden, logit_grads = blocks[class_id]
                    hidden.T.dot(logit_grads, weight_grads)
                    logit_grads.dot(transposed_weights, buffers.from_tokens[rows])
                else:
                    weight_grads[:] = 0
            yield "tokens", chunk_slice, chunk_grads

        hidden_grads = np.add(
            buffers.to_hidden, buffers.from_tokens, out=buffers.to_hidden
        )
        hidden_grads *= np.subtract(
            1, np.square(buffers.hidden, out=buffers.hidden), out=buffers.hidden
        )[:, :-1]
        weight_grads = _outer_sum(buffers.inputs, hidden_grads)
        _tiled_matmul(hidden_grads, _aligned_copy(weights["hidden"].T), buffers.inputs)
        yield "hidden", slice(None), weight_grads

        context_grads = buffers.inputs[: len(windows)].reshape(batch.context.size, -1)
        yield "embeddings", *_sum_rows_by_index(
            context_grads, batch.context.ravel(), len(self._classes)
        )

    def _plan_runs(self) -> Iterator[tuple[slice, np.ndarray, list]]:
        """Group adjacent classes into gradient chunks. Yield each chunk's slice of `tokens`, its
        gradient buffer, and a (class ID, transposed weights, buffer view) tuple per class.
        """
        offsets, chunk_start = self._offsets, 0
        buffer_size = _SLOPES_AT_ONCE + max(block.size for block in self._tokens)
        grads = _aligned_copy(np.zeros(buffer_size, self.weights["tokens"].dtype))
        chunk_classes = []
        for class_id, weights in enumerate(self._tokens):
            start = offsets[class_id] - chunk_start
            end = offsets[class_id + 1] - chunk_start
            chunk_classes.append(
                (class_id, weights[:-1].T, grads[start:end].reshape(weights.shape))
            )
            if end >= _SLOPES_AT_ONCE or weights is self._tokens[-1]:
                yield slice(chunk_start, chunk_start + end), grads[:end], chunk_classes
                chunk_start, chunk_classes = chunk_start + end, []

    def _by_class(self, windows: np.ndarray) -> _Batch:
        center = windows.shape[1] // 2
        classes = self._classes.take(windows[:, center])
        order = classes.argsort(kind="stable")
        windows = windows.take(order, axis=0)
        target_indices = self._places.take(windows[:, center])
        return _Batch(
            order, _extract_context(windows), classes.take(order), target_indices
        )

    def _choose_classes(self, batch: _Batch) -> _Softmaxes:
        """Run the forward pass up to the class softmaxes. The workspace stores their values, the
        inputs and the hidden activations, which end in a constant 1 for the bias term.
        """
        batch_size = len(batch.order)
        weights = self.weights
        if self._room.tiles != (num_tiles := -(-batch_size // _TILE)):
            self._room = _Workspace(num_tiles, weights)
        buffers = self._room
        inputs = buffers.inputs[:batch_size].reshape(*batch.context.shape, -1)
        # In its default mode, `take` would write to a temporary buffer and then copy it.
        weights["embeddings"].take(batch.context, axis=0, out=inputs, mode="clip")
        _tiled_matmul(buffers.inputs, weights["hidden"], buffers.hidden[:, :-1])
        np.tanh(buffers.hidden, out=buffers.hidden)[:, -1] = 1
        compute_logits = partial(
            _tiled_matmul, buffers.hidden, weights["classes"], buffers.classes
        )
        logits = buffers.classes[:batch_size].ravel()
        starts = buffers.starts[:batch_size]
        return _Softmaxes(
            compute_logits, logits, starts, len(self._sizes), batch.classes
        )

    def _choose_tokens(self, batch: _Batch) -> tuple[_Softmaxes, dict[int, tuple]]:
        """Compute the within-class softmaxes from the hidden activations in the workspace.

        Also returns the row slice, activations and block of softmax values for each class in the
        batch. All logits share one array, so only the matrix products need a call per class.
        """
        hidden = self._room.hidden
        widths = self._sizes.take(batch.classes)
        ends = widths.cumsum()
        class_counts = np.bincount(batch.classes)
        logits = np.empty(ends[-1], hidden.dtype)
        blocks = {}
        row = offset = 0
        for class_id, (count, size) in enumerate(
            zip(class_counts.tolist(), self._sizes.tolist())
        ):
            if count:
                rows, block = (
                    slice(row, row + count),
                    logits[offset : offset + count * size],
                )
                blocks[class_id] = rows, hidden[rows], block.reshape(count, size)
                row, offset = row + count, offset + count * size

        def compute_logits() -> None:
            for class_id, (_, activations, block) in blocks.items():
                activations.dot(self._tokens[class_id], block)

        segment_widths = int(widths[0]) if len(blocks) == 1 else widths
        return (
            _Softmaxes(
                compute_logits, logits, ends - widths, segment_widths, batch.places
            ),
            blocks,
        )


class _Softmaxes:
    """Softmaxes over the segments of `values` defined by `starts` and `widths`.

    `compute_logits` writes the logits to `values`, where they are exponentiated in place.
    `targets` holds the target index within each segment.
    """

    def __init__(
        self,
        compute_logits: Callable[[], None],
        values: np.ndarray,
        starts: np.ndarray,
        widths: int | np.ndarray,
        targets: np.ndarray,
    ):
        self._values = values
        self._widths = widths
        self._right = starts + targets
        for subtract_max in (False, True):
            compute_logits()
            if subtract_max:
                values -= np.maximum.reduceat(values, starts).repeat(widths)
            self._chosen = values.take(self._right)
            with np.errstate(over="ignore", invalid="ignore"):
                np.exp(values, out=values)
                if isinstance(widths, int):
                    self._totals = values.reshape(-1, widths).dot(
                        np.ones(widths, values.dtype)
                    )
                else:
                    self._totals = np.add.reduceat(values, starts)
            if (
                self._totals.min() > 1 / _SAFE_TOTAL
                and self._totals.max() < _SAFE_TOTAL
            ):
                break

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each target."""
        return self._chosen - np.log(self._totals, dtype=float)

    def to_errors(self, loss_scale: float) -> None:
        """Overwrite the values with the logit gradients of the scaled negative log-likelihood."""
        self._values *= (loss_scale / self._totals).repeat(self._widths)
        self._values[self._right] -= loss_scale


def _aligned_copy(array: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that rows and vector loads do not span two lines."""
    buffer = np.empty(array.nbytes + _CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        array.shape, array.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    copy[...] = array
    return copy


def _reshape_to_tiles(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, _TILE, rows.shape[1])


def _tiled_matmul(rows: np.ndarray, matrix: np.ndarray, out: np.ndarray) -> None:
    np.matmul(_reshape_to_tiles(rows), matrix, out=_reshape_to_tiles(out))


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` tile by tile."""
    return (_reshape_to_tiles(left).swapaxes(1, 2) @ _reshape_to_tiles(right)).sum(
        axis=0
    )


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, so that each row is copied in one operation."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()


def _sum_rows_by_index(
    rows: np.ndarray, indices: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `indices` and the sum of `rows` for each. All must be below `limit`."""
    indices = indices.astype(np.intp)
    seen = np.zeros(limit, bool)
    seen[indices] = True
    distinct = np.flatnonzero(seen)
    positions = np.empty(limit, np.intp)
    positions[distinct] = np.arange(len(distinct))
    sums = np.zeros((len(distinct), rows.shape[1]), rows.dtype)

    # Scatter-add costs the same for a complex number as for a float, so pack floats in pairs.
    packed_dtype = (
        rows.dtype if rows.shape[1] % 2 else np.promote_types(rows.dtype, np.complex64)
    )
    packed = sums.view(packed_dtype)
    flat_indices = (
        np.arange(packed.size).reshape(packed.shape).take(positions[indices], axis=0)
    )
    np.add.at(packed.ravel(), flat_indices.ravel(), rows.view(packed_dtype).ravel())
    return distinct, sums


def _extract_context(windows: np.ndarray) -> np.ndarray:
    center = windows.shape[1] // 2
    sides = _as_row_view(windows[:, :center]), _as_row_view(windows[:, center + 1 :])
    return np.stack(sides, axis=1).view(windows.dtype)


class Trainer:
    """Trains a copy of a network with RMSProp.

    Instead of decaying all accumulated squared gradients at each step, new ones get an increasing
    weight. The moving average is the same, but a step can skip the embeddings that its batch does
    not use, which is most of them.
    """

    _DECAY = 0.99
    _LEAST_SCALE = 1e-5
    _GREATEST_WEIGHT = 10

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self._layers = _Layers(network)
        self._learning_rate = learning_rate
        self._squares = {
            name: _aligned_copy(np.zeros_like(param))
            for name, param in self._layers.weights.items()
        }
        self._weight, self._total_weight = 1.0, 0.0

    @property
    def vector(self) -> np.ndarray:
        """The current parameters, ordered as in `WindowNetwork.flat`."""
        return self._layers.flat()

    def step(self, windows: np.ndarray) -> None:
        """Run one training step on a batch."""
        self._raise_weight()

        # Scale gradients by the square root of the weight, so their squares are already weighted.
        for name, rows, grads in self._layers.slopes(
            windows, self._weight**0.5 / len(windows)
        ):
            params = self._layers.weights[name]
            square_sums = self._squares[name]
            if isinstance(rows, slice):
                self._update(params[rows], square_sums[rows], grads)
            else:
                gathered = params.take(rows, axis=0), square_sums.take(rows, axis=0)
                self._update(*gathered, grads)
                for target, updated in zip((params, square_sums), gathered):
                    _as_row_view(target).put(rows, _as_row_view(updated))

    def _raise_weight(self) -> None:
        if self._weight > self._GREATEST_WEIGHT:
            for square_sums in self._squares.values():
                square_sums /= self._weight
            self._weight, self._total_weight = 1.0, self._total_weight / self._weight
        self._weight /= self._DECAY
        self._total_weight += self._weight

    def _update(
        self, values: np.ndarray, square_sums: np.ndarray, grads: np.ndarray
    ) -> None:
        sqrt_total_weight = self._total_weight**0.5
        squared_grads = np.square(grads)
        square_sums += squared_grads
        scale = np.sqrt(square_sums, out=squared_grads)
        scale += self._LEAST_SCALE * sqrt_total_weight
        grads *= self._learning_rate * sqrt_total_weight / self._weight**0.5
        grads /= scale
        values -= grads
