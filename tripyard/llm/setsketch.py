"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021) for sets of 64-bit hashes.

Each register stores the minimum exponential random value drawn for it by the set's elements, quantized
on a logarithmic scale. The sketch of a union is the element-wise maximum of the sketches, and the
fraction of equal registers in two sketches approximates the Jaccard similarity of their sets.
"""

import math
from collections.abc import Sequence

import numpy as np

from tripyard.llm.words import splitmix64_mix

NUM_REGISTERS = 192

# The paper's parameters for 16-bit registers: logarithm base, exponential rate and maximum register value.
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_GRID = np.linspace(0, 1, 65)


def build_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers per set. An empty set produces all zeros.

    Each element draws increasing values with exponential spacings, assigns each to a random register, and
    stops once they exceed its set's largest register minimum. Large sets therefore need about one draw per element.
    """
    minima = np.full((len(sets), NUM_REGISTERS), np.inf)
    seeds = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    last_values, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64
        )
        bits = splitmix64_mix(seeds + draw_indices[:, None] * _SPLITMIX_INCREMENT)
        spacings = np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40) * (
            -1 / (NUM_REGISTERS * RATE)
        )
        values = last_values + (
            spacings.cumsum(axis=0) if len(draw_indices) > 1 else spacings
        )
        registers = ((bits.view(np.int64) & (2**24 - 1)) * NUM_REGISTERS) >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * NUM_REGISTERS + registers).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        num_draws = num_draws + len(draw_indices)
    return np.clip(np.floor(1 - np.log(minima) / math.log(BASE)), 0, TOP).astype("<u2")


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between ``sketch`` and each of ``other_sketches``, given the set sizes.

    Maximizes a multinomial likelihood over the counts of greater, smaller and equal registers.
    """
    num_greater = (sketch > other_sketches).sum(axis=1)[:, None]
    num_smaller = (sketch < other_sketches).sum(axis=1)[:, None]
    size_frac = (size / (size + other_sizes))[:, None]
    similarity_grid = _GRID * np.minimum(
        size_frac / (1 - size_frac), (1 - size_frac) / size_frac
    )
    set_diff_fracs = np.stack(
        [
            size_frac - (1 - size_frac) * similarity_grid,
            1 - size_frac - size_frac * similarity_grid,
        ]
    )
    p_greater, p_smaller = np.maximum(
        -np.log1p(-set_diff_fracs * (BASE - 1) / BASE) / math.log(BASE), 1e-300
    )
    log_likelihood = num_greater * np.log(p_greater) + num_smaller * np.log(p_smaller)
    log_likelihood += (NUM_REGISTERS - num_greater - num_smaller) * np.log1p(
        -p_greater - p_smaller
    )
    return similarity_grid[
        np.arange(len(other_sketches)), log_likelihood.argmax(axis=1)
    ]


def choose_band_layout(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the LSH ``(num_bands, band_size)`` with the widest bands that meets ``miss_rate`` at ``similarity``.

    ``miss_rate`` bounds the false negative rate: the probability that two such sets share no band.
    """
    for band_size in range(NUM_REGISTERS, 0, -1):
        for num_bands in range(1, NUM_REGISTERS // band_size + 1):
            if (1 - similarity**band_size) ** num_bands <= miss_rate:
                return num_bands, band_size
    raise ValueError(
        f"{NUM_REGISTERS} registers cannot find a similarity of {similarity} at a miss rate of {miss_rate}"
    )


def estimate_lower_bound(similarity: float, miss_rate: float) -> float:
    """Return the Hoeffding bound that an estimate of ``similarity`` falls below with probability at most ``miss_rate``."""
    return similarity - math.sqrt(-math.log(miss_rate) / (2 * NUM_REGISTERS))
