"""Executor-side language model scoring: bit predictors, a gated mixer and calibration.

Each byte of a text is encoded as one to three 4-bit *symbols*, with common bytes taking one. Each
predictor hashes one context to a slot holding counts for the 16 possible next symbols, so a single
lookup gives the odds of all four bits. Texts are processed in batches, one block of symbols at a
time. Each text has its own weights, so its score is independent of the other texts in the batch.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from driftgauge.llm.words import (
    counts_to_offsets,
    iter_text_chunks,
    concat_ranges,
    get_bytes_and_offsets,
    mix_hashes,
)

# The contexts are the last 4 symbols, the current word prefix, and that prefix plus the previous
# word. All predictors share one hash table, with a salt per predictor to separate their contexts.
_SALTS = np.array(
    [0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0], np.uint64
)
N_PREDICTORS = len(_SALTS)

# A gate combines the position in the word and both word predictors' confidence, at 4 levels each.
N_GATES = 4 * 4 * 4

# The calibration curve is an odd, piecewise linear function: a weighted sum of the mixed logit
# clipped at each of these knots. It is initialized to the identity.
CURVE_KNOTS = np.array([2, 16], np.float32)
IDENTITY_CURVE = np.array([0, 1], np.float32)

BLOCK = 256
MIXER_RATE = 0.003
REFINER_RATE = 0.0002
LOGIT_STEPS = 12

_PRIOR_COUNT = 0.3
_CONFIDENCE_THRESHOLDS = (0, 3, 24)
_LANES_PER_BATCH = 48
_SCORED_BYTES, _SCORED_TEXTS = 1 << 19, 4096
_HASH_BASE = 0x9E3779B97F4A7C15

# The most frequent bytes in Latin-script text: 14 take one symbol and 16 take two. All others take
# three. Any such encoding gives valid probabilities; a well-matched one leaves fewer bits to predict.
_COMMON_BYTES = b" etaoinsrhldcu" + b"mfpgwybvkq,.\n\xc3jz"

# The bits above a symbol's low four hold its position in the byte's encoding and these end flags.
_ENDS_WORD, _ENDS_TEXT = 64, 128
_PAD_SYMBOL = b"\0"

# Maps an array of cells to each cell's four 8-bit logits, signed in favor of its symbol, and its
# slot's confidence level from 0 to 3.
Predictors = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _encode_byte(byte: int) -> bytes:
    rank = _COMMON_BYTES.find(byte)
    code = (
        [15, byte >> 4, byte & 15]
        if rank < 0
        else [rank] if rank < 14 else [14, rank - 14]
    )
    symbols = [16 * position + bits for position, bits in enumerate(code, 1)]
    symbols[-1] += {ord(" "): _ENDS_WORD, ord("\n"): _ENDS_TEXT}.get(byte, 0)
    return bytes(symbols).ljust(4, _PAD_SYMBOL)


_BYTE_ENCODINGS = np.frombuffer(b"".join(map(_encode_byte, range(256))), np.uint32)


def count_cells(
    texts: pa.Array, slot_bits: int, low: int = 0, high: int = 1 << 64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct cells and their counts for each batch of texts.

    Only cells from ``low`` (inclusive) to ``high`` (exclusive) are counted.
    """
    for stream in iter_streams(texts, slot_bits):
        cells_in_range = [
            row.compress((row >= low) & (row < high))
            for row in stream.cells[:, :-BLOCK]
        ]
        yield np.unique(np.concatenate(cells_in_range), return_counts=True)


def branch_counts(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return five rows of branch counts for sorted, distinct cells.

    Row b counts the slot's symbols that first differ from the cell's symbol at bit b. The last row
    counts the cell's own symbol. Each column sums to the total count of that cell's slot.
    """
    cumulative = counts_to_offsets(counts)
    differing_bits = cells[1:] ^ cells[:-1]
    cumulative = cumulative.astype(np.min_scalar_type(cumulative[-1]))
    branches = np.empty((5, len(cells)), cumulative.dtype)
    branches[4] = matches = np.diff(cumulative)
    for bit in reversed(range(4)):
        bounds = np.flatnonzero(
            np.concatenate([[True], differing_bits >= 16 >> bit, [True]])
        )
        prefix_counts = np.diff(cumulative[bounds]).repeat(np.diff(bounds))
        branches[bit], matches = prefix_counts - matches, prefix_counts
    return branches


def predict(branches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert branch counts to logits, with a confidence level based on each slot's total count."""
    logits, matches = np.empty((branches.shape[1], 4), np.int8), branches[4].astype(
        np.float32
    )
    for bit in reversed(range(4)):
        mismatches = branches[bit].astype(np.float32)
        log_odds = np.log((matches + _PRIOR_COUNT) / (mismatches + _PRIOR_COUNT))
        logits[:, bit] = np.clip(np.rint(log_odds * LOGIT_STEPS), -127, 127)
        matches += mismatches
    confidence = sum(
        (matches > threshold).view(np.uint8) for threshold in _CONFIDENCE_THRESHOLDS
    )
    return logits.view(np.int32).ravel(), confidence


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, trim each text and collapse whitespace to single spaces."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return pc.binary_join(words, pa.scalar(" ", pa.large_string()))


def iter_streams(texts: pa.Array, slot_bits: int) -> Iterator["Stream"]:
    """Yield one stream per size-bounded batch of texts, without splitting any text."""
    for chunk in iter_text_chunks(texts, _SCORED_BYTES):
        for start in range(0, len(chunk), _SCORED_TEXTS):
            yield Stream(chunk[start : start + _SCORED_TEXTS], slot_bits)


class Stream:
    """A batch of normalized texts, each terminated by an end byte and encoded as symbols.

    Text i lies between ``bounds[i]`` and ``bounds[i + 1]``. A block of padding follows the last.
    """

    def __init__(self, texts: pa.Array, slot_bits: int):
        data, bounds = get_bytes_and_offsets(normalize_texts(texts))
        text = np.insert(data, bounds[1:], ord("\n"))
        encoded = _BYTE_ENCODINGS.take(text).tobytes().translate(None, _PAD_SYMBOL)
        self.data = np.frombuffer(encoded + bytes([_ENDS_TEXT]) * BLOCK, np.uint8)
        self.n_bytes = np.diff(bounds) + 1
        self._word_ends = np.flatnonzero(self.data >= _ENDS_WORD) + 1
        text_ends = self._word_ends[self.data[self._word_ends - 1] >= _ENDS_TEXT]
        self.bounds = np.append(0, text_ends[:-BLOCK])

        self.cells = np.empty((N_PREDICTORS, len(self.data)), np.uint64)
        self._fill_recent_context(self.cells[0])
        self._fill_word_contexts(*self.cells[1:])
        for context, salt in zip(self.cells, _SALTS, strict=True):
            context ^= salt
            mix_hashes(context)
            context >>= 64 - slot_bits
            context <<= 4
            context += self.data & 15

    @property
    def word_starts(self) -> np.ndarray:
        """The start offset of each word. An empty text counts as one word: just the end byte."""
        return np.append(0, self._word_ends[: -BLOCK - 1])

    @property
    def places(self) -> np.ndarray:
        """Each symbol's position within its word, binned from 0 (first symbol) to 3."""
        starts = np.append(0, self._word_ends[:-1]).astype(np.int32)
        position = np.arange(len(self.data), dtype=np.int32) - starts.repeat(
            self._word_ends - starts
        )
        return (position > 0).astype(np.uint8) + (position > 2) + (position > 5)

    def _fill_recent_context(self, out: np.ndarray) -> None:
        """Pack the four symbols before each position into an integer, zero-padded at text starts."""
        padded = np.concatenate([np.zeros(4, np.uint8), self.data])
        out[:] = np.ndarray(len(self.data), "<u4", padded, strides=(1,))
        for n_preceding in range(4):
            out[self.bounds[:-1] + n_preceding] &= (1 << 32) - (
                1 << (32 - 8 * n_preceding)
            )

    def _fill_word_contexts(
        self, word_hashes: np.ndarray, bigram_hashes: np.ndarray
    ) -> None:
        """Compute rolling hashes from the start of the current word and of the previous word."""
        n = len(self.data)
        starts = np.append(0, self._word_ends[:-1])
        previous_starts = np.where(
            self.data[starts - 1] >= _ENDS_TEXT, starts, np.roll(starts, 1)
        )
        word_idx = np.arange(len(starts)).repeat(self._word_ends - starts)
        prefix_sums = np.zeros(n + 1, np.uint64)
        np.cumsum(
            _powers(_HASH_BASE, n) * self.data, dtype=np.uint64, out=prefix_sums[1:]
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), n)
        for context_starts, out in (
            (starts, word_hashes),
            (previous_starts, bigram_hashes),
        ):
            np.subtract(
                prefix_sums[:-1],
                prefix_sums[context_starts].take(word_idx, mode="wrap"),
                out=out,
            )
            out *= inverse_powers[context_starts].take(word_idx, mode="wrap")


class Mixer:
    """An online logistic mixer with gated weights and a calibration curve per lane (one text)."""

    def __init__(
        self,
        stream: Stream,
        predictors: Predictors,
        weights: np.ndarray,
        curve: np.ndarray,
        n_lanes: int,
    ):
        logits, confidence = predictors(stream.cells)
        columns = compute_gates(stream, confidence), *logits
        self._blocks = [sliding_window_view(column, BLOCK) for column in columns]
        self._buffers: dict[str, np.ndarray] = {}
        self.weights = np.tile(weights, n_lanes)
        self.curves = np.tile(curve, (n_lanes, 1))

    def read(
        self, starts: np.ndarray, lengths: np.ndarray, lanes: np.ndarray
    ) -> np.ndarray:
        """Compute each symbol's natural log-probability for one block per lane, then update weights.

        Logits are signed in favor of the observed bit, so its probability is always their sigmoid.
        Axes are p for predictor, b for bit, l for lane and n for the symbol in the block. A partial
        block is read past its end, which is safe because it is the last block in its lane.
        """
        gates, *logits = (blocks[starts] for blocks in self._blocks)
        inputs = self._buffer("inputs", N_PREDICTORS, 4, len(lanes), BLOCK)
        for packed, out in zip(logits, inputs, strict=True):
            out.reshape(4, -1)[...] = packed.view(np.int8).reshape(-1, 4).T
        gates = gates + lanes[:, None] * N_GATES
        weights = self.weights.take(gates, axis=1, mode="wrap")
        weights /= LOGIT_STEPS
        curves = self.curves[lanes]

        clipped = self._buffer("bent", len(lanes), len(CURVE_KNOTS), 4 * BLOCK)
        mixed = self._buffer("mixed", len(lanes), 4, BLOCK)
        np.einsum("pbln,pln->lbn", inputs, weights, out=mixed)
        flat = mixed.reshape(len(lanes), 1, -1)
        for i, knot in enumerate(CURVE_KNOTS):
            flat[:, 0].clip(-knot, knot, out=clipped[:, i])

        # Reuse one buffer for the calibrated logit, then the bit's probability, then its error.
        np.matmul(-curves[:, None], clipped, out=flat)
        np.exp(flat, out=flat)
        flat += 1
        np.reciprocal(flat, out=flat)
        log_probs = np.log(mixed).sum(axis=1)
        errors = np.subtract(1, mixed, out=mixed)

        updates = np.einsum("pbln,lbn->pln", inputs, errors, out=weights)
        updates *= MIXER_RATE / LOGIT_STEPS
        for predictor_weights, update in zip(self.weights, updates, strict=True):
            np.add.at(predictor_weights, gates.ravel(), update.ravel())
        updates = (np.vecdot(clipped, flat) * REFINER_RATE).clip(-0.1, 0.1)
        np.add.at(self.curves, lanes, (curves + updates).clip(-2, 2) - curves)
        return log_probs[np.arange(BLOCK) < lengths[:, None]]

    def _buffer(self, name: str, *shape: int) -> np.ndarray:
        """Return a scratch buffer, reused across blocks so that it stays in the CPU cache."""
        if name not in self._buffers or self._buffers[name].shape != shape:
            self._buffers[name] = np.empty(shape, np.float32)
        return self._buffers[name]


def log_probabilities(
    stream: Stream, predictors: Predictors, weights: np.ndarray, curve: np.ndarray
) -> np.ndarray:
    """Return each symbol's natural log-probability. Every text starts from the given weights."""
    positions = stream.bounds[:-1].copy()
    ends = stream.bounds[1:]
    mixer = Mixer(stream, predictors, weights, curve, len(positions))
    log_probs = np.empty(ends[-1], np.float32)
    # Schedule the longest texts first to minimize stragglers.
    pending = np.argsort(positions - ends)
    while len(pending):
        lanes = pending[:_LANES_PER_BATCH]
        lengths = np.minimum(ends[lanes] - positions[lanes], BLOCK)
        log_probs[concat_ranges(positions[lanes], lengths)] = mixer.read(
            positions[lanes], lengths, lanes
        )
        positions[lanes] += lengths
        pending = pending[positions[pending] < ends[pending]]
    return log_probs


def compute_gates(stream: Stream, confidence: np.ndarray) -> np.ndarray:
    """Return each symbol's gate index from its position in the word and predictor confidence."""
    return (stream.places * 4 + confidence[1]) * 4 + confidence[2]


def _powers(base: int, n: int) -> np.ndarray:
    """Return the first ``n`` powers of ``base`` modulo 2^64, computed as an outer product."""
    stride = math.isqrt(n) + 1
    low_powers = np.cumprod(np.full(stride, base, np.uint64))
    high_powers = np.cumprod(
        np.append(np.uint64(1), low_powers[-1:].repeat(stride - 1))
    )
    return np.outer(high_powers, low_powers).ravel()[:n]
