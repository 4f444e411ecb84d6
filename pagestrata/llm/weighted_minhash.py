"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The samples of two weighted sets collide with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from pagestrata.llm.arrays import GOLDEN_RATIO_64, mix64, generate_odd_multipliers

_FEATURE_BATCH_SIZE = 256


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a signature of ``num_samples`` hashes from hashed ``features`` with positive ``weights``."""
    salts = generate_odd_multipliers(num_samples)[:, None]
    sample_indices = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        # The random values depend only on the feature and sample index, so they are consistent across documents.
        bits = mix64(features[batch] + salts)
        extra_bits = bits * GOLDEN_RATIO_64
        r = -np.log(_bits_to_uniform(bits, 0) * _bits_to_uniform(bits, 21))
        c = -np.log(_bits_to_uniform(bits, 42) * _bits_to_uniform(extra_bits, 43))
        beta = _bits_to_uniform(extra_bits, 22)
        t = np.floor(np.log(weights[batch], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = sample_indices, log_a.argmin(axis=1)
        is_new_min = log_a[min_indices] < min_log_a
        min_log_a[is_new_min] = log_a[min_indices][is_new_min]
        signature[is_new_min] = mix64(
            bits[min_indices] + t[min_indices].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return signature


def compute_band_keys(signature: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH key for each band of ``rows_per_band`` samples."""
    return signature.reshape(-1, rows_per_band).sum(axis=1).view(np.int64)


def _bits_to_uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """Map the 21 bits starting at ``shift`` to uniform values in the open interval (0, 1)."""
    integers = (bits >> np.uint64(shift)).astype(np.int32) & (2**21 - 1)
    return (integers.astype(np.float32) + np.float32(0.5)) * np.float32(2**-21)
