"""Fit the mixer's initial weights and calibration curve on every bit of a corpus.

The mixer's only input for a bit is its *pattern*: a gate and three logits. Tasks count the patterns
in their texts, with each logit quantized to the nearest of 31 levels. These histograms are bounded
in size and merge exactly, so one pass supports all training steps, regardless of partitioning.
"""

import math

import numpy as np
import pyarrow as pa

from driftgauge.llm import mixing
from driftgauge.llm.contexts import CellCounts, CellIndex, fast_argsort, run_starts
from driftgauge.llm.words import mix_hashes

# Quantization levels are densest where logits are most common, and include those for counts 1 to 4.
_LOGIT_MAGNITUDES = np.array(
    [3, 7, 12, 18, 24, 29, 32, 38, 46, 55, 65, 77, 91, 107, 127]
)
_LEVELS = np.concatenate([-_LOGIT_MAGNITUDES[::-1], [0], _LOGIT_MAGNITUDES])

# Lookup tables indexed by a logit's byte value. Ties round toward zero.
_LOGITS = np.arange(256, dtype=np.uint8).view(np.int8)
_NEAREST_LEVEL = bytes(
    np.abs(_LOGITS[:, None] - _LEVELS * 1.001).argmin(axis=1).tolist()
)
_SHAPE = (mixing.N_GATES, *[len(_LEVELS)] * mixing.N_PREDICTORS)

# Schedule of the equivalent online mixer: four blocks per step, with the learning rate multiplier
# decaying from _PACE to half that value after _SLOWING_STEPS steps.
_STEP_BITS = 4 * 4 * mixing.BLOCK
_PACE, _SLOWING_STEPS = 0.5, 300


def count_patterns(
    texts: pa.Array, text_counts: np.ndarray, cell_counts: CellCounts, slot_bits: int
) -> np.ndarray:
    """Count the occurrences of each pattern in ``texts``.

    ``text_counts`` is the number of times each text was counted in ``cell_counts``. Predictions are
    leave-one-out: they exclude counts from the text itself and its duplicates, so that the weights
    generalize to unseen text.
    """
    pattern_counts = np.zeros(np.prod(_SHAPE), np.int64)
    index = CellIndex(cell_counts.cells)
    for stream in mixing.iter_streams(texts, slot_bits):
        end = stream.bounds[-1]
        lengths = np.diff(stream.bounds)
        multiplicities = text_counts[: len(lengths)].repeat(lengths)
        text_counts = text_counts[len(lengths) :]
        # Salts give each text separate slots, and offsets keep its cells contiguous when sorted.
        salts = (mix_hashes(np.arange(len(lengths), dtype=np.uint64)) << 4).repeat(
            lengths
        )
        offsets = (np.arange(len(lengths)) * len(cell_counts.cells)).repeat(lengths)
        confidence = np.zeros(stream.cells.shape, np.uint8)
        levels = []
        for cells, predictor_confidence in zip(
            stream.cells[:, :end], confidence[:, :end], strict=True
        ):
            positions = index.find(cells)
            order = fast_argsort(keys := offsets + positions)
            starts = run_starts(keys[order])
            first_idx = order[starts]
            run_lengths = np.diff(starts, append=end)
            held_out = mixing.branch_counts(
                cells[first_idx] ^ salts[starts], run_lengths * multiplicities[starts]
            )
            logits, run_confidence = mixing.predict(
                cell_counts.branches.take(positions[first_idx], axis=1) - held_out
            )
            run_ids = np.empty_like(order)
            run_ids[order] = np.arange(len(starts)).repeat(run_lengths)
            predictor_confidence[:] = run_confidence[run_ids]
            levels.append(logits[run_ids].tobytes().translate(_NEAREST_LEVEL))
        patterns = (
            mixing.compute_gates(stream, confidence)[:end].astype(np.int32).repeat(4)
        )
        for level in levels:
            patterns *= len(_LEVELS)
            patterns += np.frombuffer(level, np.uint8)
        np.add.at(pattern_counts, patterns, 1)
    return pattern_counts


def fit_initial_weights(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the initial weights and curve from patterns in ascending order and their counts.

    Runs full-batch gradient descent with the mixer's update rule. The step sizes sum to those of a
    single online mixer processing the whole corpus with a decaying learning rate.
    """
    weights = np.full(
        (mixing.N_PREDICTORS, mixing.N_GATES), 1 / mixing.N_PREDICTORS, np.float32
    )
    curve = mixing.IDENTITY_CURVE
    n_bits = int(counts.sum())
    if n_bits == 0:
        return weights, curve
    gates, *levels = np.unravel_index(patterns, _SHAPE)
    seen_gates, starts, sizes = np.unique(gates, return_index=True, return_counts=True)
    logits = (_LEVELS[np.stack(levels)] / mixing.LOGIT_STEPS).astype(
        np.float32, order="C"
    )
    total_step_size = (
        _PACE * _SLOWING_STEPS * math.log1p(n_bits / _STEP_BITS / _SLOWING_STEPS)
    )
    n_steps = math.ceil(total_step_size / _PACE)
    sample_weights = (counts / n_bits * _STEP_BITS * total_step_size / n_steps).astype(
        np.float32
    )
    for _ in range(n_steps):
        mixed = np.einsum(
            "pn,pn->n", logits, weights[:, seen_gates].repeat(sizes, axis=1)
        )
        clipped = np.stack([mixed.clip(-knot, knot) for knot in mixing.CURVE_KNOTS])
        errors = sample_weights / (1 + np.exp(np.einsum("k,kn->n", curve, clipped)))
        weights[:, seen_gates] += mixing.MIXER_RATE * np.add.reduceat(
            logits * errors, starts, axis=1
        )
        curve_update = (mixing.REFINER_RATE * (clipped * errors).sum(axis=1)).clip(
            -0.1, 0.1
        )
        curve = (curve + curve_update).clip(-2, 2)
    return weights, curve
