"""A small causal self-attention network in NumPy, with backpropagation.

One attention head with a learned relative position bias feeds a residual tanh layer. A class-factored softmax predicts
the next symbol's class and then the member of that class, so a softmax over n symbols costs about 2 sqrt(n).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, wraps
from itertools import groupby, pairwise
from math import log, prod
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from flagfall.llm.blocks import expand_ranges, sizes_to_offsets

# Chunks of these sizes fit in a core's cache, and their matmuls use the BLAS fast path for small matrices.
# Power-of-two row lengths would cause cache conflict misses.
_WINDOWS_AT_ONCE = 65
_TARGETS_AT_ONCE = 1008
_WEIGHTS_PER_CHUNK = 32768
_SMALL_MATMUL_THRESHOLD = 1_000_000
_CACHE_LINE_BYTES = 64
# Number of floats per SIMD instruction.
_SIMD_LANES = 16

_MAX_SAFE_LOGIT = 40
# exp2 is faster than exp, so logits are computed in base 2.
_BITS_PER_NAT = 1 / log(2)


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Each window predicts `stride` symbols and includes `overlap` symbols of left context.

    `width` is the size of the embeddings and the hidden layer, and must be even.
    """

    width: int = 16
    classes: int = 32
    stride: int = 16
    overlap: int = 8

    @property
    def n_symbols(self) -> int:
        return self.classes**2

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Weight shapes by name. The last column of each output layer is the bias."""
        square = self.width, self.width
        return {
            "embedding": (self.n_symbols, self.width),
            "query": square,
            "position": (self.overlap + 1,),
            "own": square,
            "attended": square,
            "class_out": (self.classes, self.width + 1),
            "member_out": (self.classes, self.classes, self.width + 1),
        }

    def unpack(self, vector: np.ndarray) -> SimpleNamespace:
        """Split a flat weight or gradient vector into named views, without copying."""
        parts = np.split(
            vector,
            sizes_to_offsets([prod(shape) for shape in self.shapes.values()])[1:-1],
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(self.shapes.items(), parts)
            }
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial weights that predict the unigram distribution regardless of context."""
        vector = np.zeros(sum(map(prod, self.shapes.values())), np.float32)
        weights = self.unpack(vector)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.query, weights.own, weights.attended):
            matrix[:] = rng.normal(0, self.width**-0.5, matrix.shape)
        weights.position[:] = -0.5 * np.abs(np.arange(self.overlap + 1) - 1)
        by_class = frequencies.reshape(self.classes, self.classes)
        weights.class_out[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        weights.member_out[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return vector


class Windows:
    """Sliding windows over texts, in which every symbol and end-of-text marker is a target exactly once.

    Texts are concatenated into one stream. Each is prefixed with end symbols and padded to a whole number of
    windows, so no window spans two texts.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        end_symbol: int,
        arch: Architecture,
    ):
        sizes = np.diff(offsets)
        n_windows = sizes // arch.stride + 1
        text_starts = sizes_to_offsets(n_windows * arch.stride + arch.overlap + 1)
        stream = np.full(text_starts[-1], end_symbol, symbols.dtype)
        for start, text in zip(
            (text_starts + arch.overlap + 1).tolist(), np.split(symbols, offsets[1:-1])
        ):
            stream[start : start + len(text)] = text
        self.text, window_idx = expand_ranges(np.zeros_like(sizes), n_windows)
        self._starts = text_starts[self.text] + window_idx * arch.stride
        self._n_targets = sizes[self.text] + 1 - window_idx * arch.stride
        self._spans = np.lib.stride_tricks.sliding_window_view(
            stream, arch.overlap + arch.stride + 1
        )
        self._stride = arch.stride

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, indices: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs and targets of the selected windows. Padding targets are -1."""
        spans = self._spans[self._starts[indices]].astype(np.intp)
        is_target = np.arange(self._stride) < self._n_targets[indices, None]
        return spans[:, :-1], np.where(is_target, spans[:, -self._stride :], -1)


def _unbuffered(method: Callable) -> Callable:
    """Shrink NumPy's ufunc buffer so rows are not copied to lengthen inner loops. Exiting `errstate` restores it."""

    @wraps(method)
    def wrapper(*args, **kwargs):
        with np.errstate():
            np.setbufsize(_SIMD_LANES**2)
            return method(*args, **kwargs)

    return wrapper


class Network:
    """The network, backed by a flat weight vector that `Adam` may update in place.

    Activations have one column per target, so sums, scaling and softmaxes are vectorized along long rows.
    """

    def __init__(self, arch: Architecture, vector: np.ndarray):
        self.shape = arch
        self.vector = vector
        self._gradient = _aligned_zeros(len(vector), vector.dtype)
        self._w, self._grad = arch.unpack(vector), arch.unpack(self._gradient)
        lag = (
            np.arange(arch.stride)
            + arch.overlap
            - np.arange(arch.overlap + arch.stride)[:, None]
        )
        self._visible = (lag >= 0) & (lag <= arch.overlap)
        self._lag = np.where(self._visible, lag, 0)
        # Viewing embeddings as complex numbers accumulates two adjacent elements per addition.
        self._pair_type = np.result_type(vector.dtype, np.complex64)
        self._pairs_of_symbol = np.arange(arch.n_symbols * arch.width // 2).reshape(
            arch.n_symbols, -1
        )
        # Each symbol's class row and member row in the output scores. Padding (-1) maps to an extra, final class.
        class_ids, member_ids = np.divmod(np.arange(arch.n_symbols + 1), arch.classes)
        self._class_of = class_ids.astype(np.min_scalar_type(arch.classes))
        self._rows_of = np.array([class_ids, arch.classes + member_ids])
        max_columns = (
            _SMALL_MATMUL_THRESHOLD
            // self._w.class_out.size
            // _SIMD_LANES
            * _SIMD_LANES
        )
        self._block_size = min(_TARGETS_AT_ONCE, max(max_columns, _SIMD_LANES))
        self._identity = np.eye(arch.width, dtype=vector.dtype)
        self._ones = np.ones(
            (2, max(arch.classes, arch.width, len(lag), _WINDOWS_AT_ONCE)), vector.dtype
        )
        self._rooms: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}

    @_unbuffered
    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each target, or 0 for padding."""
        hidden = self._room("hidden", (self.shape.width, targets.size))
        w = self._attention_weights()
        for windows, columns in self._parts(inputs):
            self._attend(windows, w, hidden[:, columns])
        slots = self._seat(targets)
        result = np.zeros(len(slots.source), self.vector.dtype)
        for block in self._predict(hidden, slots):
            log_probs = np.log(block.odds.take(block.chosen)) - np.log(block.totals)
            np.add(log_probs[0], log_probs[1], result[block.columns])
        return result.take(slots.of_target).reshape(targets.shape)

    @_unbuffered
    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the targets' mean negative log-likelihood. The next call overwrites it."""
        self._gradient.view(np.uint8).fill(0)
        hidden = self._room("hidden", (self.shape.width, targets.size))
        w = self._attention_weights()
        chunks = self._parts(inputs)
        slots = self._seat(targets)
        activations = [
            self._attend(windows, w, hidden[:, columns], i)
            for i, (windows, columns) in enumerate(chunks)
        ]
        d_grouped = self._predict_backward(hidden, slots)
        d_prior = 0
        for _, columns in reversed(chunks):
            d_prior += self._attend_backward(
                activations.pop(), w, d_grouped, slots.of_target[columns]
            )
        self._grad.position[:] = np.bincount(self._lag.ravel(), d_prior.ravel())
        return self._gradient

    def _room(self, name: str, shape: tuple[int, ...], index: int = 0) -> np.ndarray:
        """Return a scratch buffer that is valid until the next request for the same `name` and `index`.

        Buffers are cache-line aligned, and reusing them keeps them in the CPU cache.
        """
        buffer, view = self._rooms.get((name, index), (None, None))
        if view is None or view.shape != shape:
            if view is None or len(buffer) < prod(shape):
                buffer = _aligned_zeros(prod(shape), self.vector.dtype)
            view = buffer[: prod(shape)].reshape(shape)
            self._rooms[name, index] = buffer, view
        return view

    def _parts(self, inputs: np.ndarray) -> list[tuple[np.ndarray, slice]]:
        """Split the windows into chunks, each paired with the column slice of its targets."""
        bounds = pairwise([*range(0, len(inputs), _WINDOWS_AT_ONCE), len(inputs)])
        return [
            (inputs[low:high], slice(low * self.shape.stride, high * self.shape.stride))
            for low, high in bounds
        ]

    def _by_window(self, layer: np.ndarray) -> np.ndarray:
        """Return a view of `layer` with one matrix per window."""
        return layer.reshape(len(layer), -1, self.shape.stride).swapaxes(0, 1)

    def _column_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum each column using a matrix-matrix product, which is faster than `sum` or a matrix-vector product."""
        return (self._ones[:, : values.shape[-2]] @ values)[..., 0, :]

    def _attention_weights(self) -> SimpleNamespace:
        """Precompute the weights shared by a batch's chunks. `prior` is the masked, exponentiated position bias."""
        w = self._w
        prior = self._room(
            "prior", (len(self._lag), _WINDOWS_AT_ONCE * self.shape.stride)
        )
        self._by_window(prior)[:] = np.exp(w.position)[self._lag] * self._visible
        mixing = np.concatenate([w.own, w.attended]).T
        backward = np.concatenate([self._identity, w.own.T, w.query.T])
        return SimpleNamespace(
            prior=prior,
            query=w.query.T * _BITS_PER_NAT,
            mixing=mixing,
            back=backward.copy(),
        )

    def _attend(
        self, inputs: np.ndarray, w: SimpleNamespace, hidden: np.ndarray, index: int = 0
    ) -> SimpleNamespace:
        """Apply masked attention and the tanh layer, writing the output to `hidden`.

        The key and value projections are folded into the `query` and `attended` weights. The returned activations
        are valid until the next call with the same buffer `index`.
        """
        (width, n), by_window, s = (
            hidden.shape,
            self._by_window,
            SimpleNamespace(inputs=inputs),
        )
        s.embedded = _gather(
            self._w.embedding,
            inputs,
            0,
            self._room("embedded", (*inputs.shape, width), index),
        )
        s.both, s.shares = self._room("both", (2 * width, n), index), self._room(
            "shares", (len(w.prior), n), index
        )
        s.own, s.attended = s.both[:width], s.both[width:]
        by_window(s.own)[:] = s.embedded[:, self.shape.overlap :].mT
        queries = np.matmul(w.query, s.own, self._room("term", (width, n)))
        _exponentiate_logits(
            partial(np.matmul, s.embedded, by_window(queries), by_window(s.shares)),
            s.shares,
        )
        s.shares *= w.prior[:, :n]
        s.shares *= 1 / self._column_sums(s.shares)
        np.matmul(s.embedded.mT, by_window(s.shares), by_window(s.attended))
        s.mixed = np.matmul(w.mixing, s.both, self._room("mixed", (width, n), index))
        np.add(s.own, np.tanh(s.mixed, out=s.mixed), hidden)
        return s

    def _attend_backward(
        self,
        s: SimpleNamespace,
        w: SimpleNamespace,
        d_grouped: np.ndarray,
        at: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate the hidden-layer gradient in slots `at`, and return the gradient of the window log-prior.

        Overwrites the saved activations `s`.
        """
        (width, n), by_window, grad = s.own.shape, self._by_window, self._grad
        d_branches = self._room("paths", (3, width, n))
        d_hidden = _gather(d_grouped, at, 1, d_branches[0])
        d_mixed = d_branches[1]
        d_queries = d_branches[2]
        np.subtract(1, np.square(s.mixed, out=d_mixed), out=d_mixed)
        d_mixed *= d_hidden
        d_mixing = s.both @ d_mixed.T
        grad.own += d_mixing[:width]
        grad.attended += d_mixing[width:]
        d_attended = np.matmul(self._w.attended, d_mixed, s.mixed)
        d_scores = self._room("d_scores", s.shares.shape)
        np.matmul(s.embedded, by_window(d_attended), by_window(d_scores))
        d_attended *= s.attended
        d_scores -= self._column_sums(d_attended)
        d_scores *= s.shares
        np.matmul(s.embedded.mT, by_window(d_scores), by_window(d_queries))
        grad.query += s.own @ d_queries.T

        # Embeddings are stored as rows. Recomputing a product with one row per target is faster than transposing it.
        rows = s.mixed.reshape(n, width)
        stacked = s.mixed.reshape(len(s.inputs), -1, width)
        np.matmul(d_mixed.T, self._w.attended.T.copy(), rows)
        d_embedded = np.matmul(by_window(s.shares), stacked, s.embedded)
        np.matmul(s.own.T, self._w.query, rows)
        d_embedded += np.matmul(
            by_window(d_scores), stacked, s.shares.reshape(d_embedded.shape)
        )
        np.matmul(d_branches.reshape(-1, n).T, w.back, rows)
        d_embedded[:, self.shape.overlap :] += stacked
        sums = grad.embedding.ravel().view(self._pair_type)
        terms = d_embedded.ravel().view(self._pair_type)
        np.add.at(sums, self._pairs_of_symbol.take(s.inputs, axis=0).ravel(), terms)
        return self._column_sums(d_scores.reshape(len(d_scores), len(s.inputs), -1))

    def _seat(self, targets: np.ndarray) -> SimpleNamespace:
        """Assign each target a slot (column), grouped by class so each class shares one matmul with its output layer.

        Adjacent rare classes are padded to the same size with empty slots, so one batched matmul handles them all.
        """
        class_ids = self._class_of.take(targets.ravel())
        order = class_ids.argsort(kind="stable")
        counts = np.bincount(class_ids, minlength=self.shape.classes + 1)
        sizes = np.maximum(
            counts[:-1],
            np.minimum(np.maximum.accumulate(counts[-2::-1])[::-1], 2 * _SIMD_LANES),
        )
        sizes += -sizes % np.where(
            sizes > _SIMD_LANES // 4, _SIMD_LANES, _SIMD_LANES // 4
        )
        pad_offsets = sizes_to_offsets(sizes - counts[:-1])
        slot_idx = pad_offsets.repeat(counts) + np.arange(len(order))
        slots = SimpleNamespace(sizes=sizes.tolist(), of_target=np.empty_like(order))
        slots.source, slots.symbols = np.full((2, len(order) + pad_offsets[-1]), -1)
        slots.of_target[order], slots.source[slot_idx], slots.symbols[slot_idx] = (
            slot_idx,
            order,
            targets.take(order),
        )
        return slots

    def _predict(
        self, hidden: np.ndarray, slots: SimpleNamespace
    ) -> Iterator[SimpleNamespace]:
        """For each block of slots, yield unnormalized probabilities of all classes and of each slot's class members."""
        hidden = _gather(
            hidden,
            slots.source,
            1,
            self._room("seated", (len(hidden), len(slots.source))),
        )
        target_rows = self._rows_of.take(slots.symbols, 1)
        start = 0
        for n, runs in _split_into_blocks(slots.sizes, self._block_size):
            s = SimpleNamespace(columns=slice(start, start + n), runs=runs)
            s.hidden = self._room("in_bits", (len(hidden) + 1, n))
            s.hidden[:-1], s.hidden[-1] = hidden[:, s.columns], 1
            s.hidden *= _BITS_PER_NAT
            s.odds = self._room("predicted", (2, self.shape.classes, n))
            s.groups = [
                (run.classes, run.part_of(s.hidden), run.part_of(s.odds[1]))
                for run in runs
            ]
            _exponentiate_logits(
                partial(_output_logits, self._w.class_out, self._w.member_out, s),
                s.odds,
            )
            s.totals, s.chosen = self._column_sums(s.odds), target_rows[
                :, s.columns
            ] * n + np.arange(n)
            yield s
            start += n

    def _predict_backward(
        self, hidden: np.ndarray, slots: SimpleNamespace
    ) -> np.ndarray:
        """Backpropagate through the output layers and return the hidden-layer gradient per slot (zero for padding)."""
        w = self._w
        grad = self._grad
        is_target = slots.symbols >= 0
        class_out = w.class_out[:, :-1].T
        member_out = w.member_out[..., :-1].mT
        loss_weights = is_target * hidden.dtype.type(1 / np.count_nonzero(is_target))
        d_grouped = self._room("seated", (len(hidden), len(loss_weights)))
        for s in self._predict(hidden, slots):
            s.odds.ravel()[s.chosen] -= s.totals
            s.odds *= (loss_weights[s.columns] / s.totals)[:, None]
            s.hidden *= 1 / _BITS_PER_NAT
            grad.class_out += s.odds[0] @ s.hidden.T
            d_hidden, d_hidden_member = self._room(
                "d_block", (2, len(hidden), s.hidden.shape[1])
            )
            np.matmul(class_out, s.odds[0], d_hidden)
            for run, (classes, run_hidden, d_logits) in zip(s.runs, s.groups):
                d_member_out = grad.member_out[classes]
                d_member_out += d_logits @ (
                    run_hidden.mT.copy()
                    if run.size <= 4 * _SIMD_LANES
                    else run_hidden.mT
                )
                np.matmul(member_out[classes], d_logits, run.part_of(d_hidden_member))
            d_hidden += d_hidden_member
            d_grouped[:, s.columns] = d_hidden
        d_grouped[:, sum(slots.sizes) :] = 0
        return d_grouped


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a weight vector in place."""

    def __init__(self, vector: np.ndarray):
        self.steps = 0
        scratch = _aligned_zeros(_WEIGHTS_PER_CHUNK, vector.dtype)
        m, v = (_aligned_zeros(len(vector), vector.dtype) for _ in range(2))
        chunks = (
            slice(start, start + len(scratch))
            for start in range(0, len(vector), len(scratch))
        )
        self._parts = [
            (chunk, vector[chunk], m[chunk], v[chunk], scratch[: len(m[chunk])])
            for chunk in chunks
        ]

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # The moments m and v are stored as decaying sums; this factor converts them to bias-corrected averages.
        correction = (
            ((1 - 0.99**self.steps) / 0.01) ** 0.5 * 0.1 / (1 - 0.9**self.steps)
        )
        for chunk, weights, m, v, scratch in self._parts:
            # The epsilon terms keep the moments of unused weights out of the slow subnormal range.
            m *= 0.9
            m += gradient[chunk] if self.steps % 64 else gradient[chunk] + 1e-20
            v *= 0.99
            v += np.add(np.square(gradient[chunk], out=scratch), 1e-14, out=scratch)
            np.divide(m, np.sqrt(v, out=scratch), out=scratch)
            weights -= np.multiply(scratch, learning_rate * correction, out=scratch)


class _ClassRun(NamedTuple):
    """A run of consecutive classes that each occupy `size` columns in a block."""

    classes: slice
    columns: slice
    size: int

    def part_of(self, layer: np.ndarray) -> np.ndarray:
        """Return a view of this run's columns in `layer`, with one matrix per class."""
        return layer[:, self.columns].reshape(len(layer), -1, self.size).swapaxes(0, 1)


def _split_into_blocks(
    sizes: list[int], limit: int
) -> Iterator[tuple[int, list[_ClassRun]]]:
    """Split classes of the given sizes into blocks of at most `limit` slots, yielding each block's width and runs."""
    runs, used, first = [], 0, 0
    for size, group in groupby(sizes):
        last = first + len(list(group))
        for low, high in pairwise(
            [*range(first, last, limit // (size or 1) or 1), last]
        ):
            for offset in range(0, size, limit):
                per_class = min(size - offset, limit)
                if used + (high - low) * per_class > limit:
                    yield used, runs
                    runs, used = [], 0
                runs.append(
                    _ClassRun(
                        slice(low, high),
                        slice(used, used + (high - low) * per_class),
                        per_class,
                    )
                )
                used += (high - low) * per_class
        first = last
    if runs:
        yield used, runs


def _gather(
    values: np.ndarray, at: np.ndarray, axis: int, out: np.ndarray
) -> np.ndarray:
    """Gather indices `at` into `out`. All indices are in bounds; "wrap" mode only avoids an internal NumPy copy."""
    return values.take(at, axis, out, "wrap")


def _output_logits(
    class_out: np.ndarray, member_out: np.ndarray, block: SimpleNamespace
) -> None:
    """Compute class logits for all columns in the block, and member logits for each run of classes."""
    np.matmul(class_out, block.hidden, block.odds[0])
    for classes, run_hidden, logits in block.groups:
        np.matmul(member_out[classes], run_hidden, logits)


def _aligned_zeros(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros. With NumPy's default alignment, each SIMD access may span two cache lines."""
    buffer = np.zeros(size * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.frombuffer(buffer, dtype, size, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _exponentiate_logits(
    compute_logits: Callable[[], object], values: np.ndarray
) -> None:
    """Apply exp2 to the logits `compute_logits` writes to `values`. On overflow or underflow, retry with clipping."""
    try:
        with np.errstate(over="raise", under="raise"):
            compute_logits()
            np.exp2(values, out=values)
    except FloatingPointError:
        compute_logits()
        np.exp2(
            values.clip(
                -_MAX_SAFE_LOGIT * _BITS_PER_NAT, _MAX_SAFE_LOGIT * _BITS_PER_NAT
            ),
            out=values,
        )
