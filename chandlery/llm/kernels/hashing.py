"""Vectorized 64-bit hash functions. They rely on unsigned arithmetic wrapping on overflow."""

import numpy as np

# 2**64 divided by the golden ratio: an odd multiplier that spreads its input over the high bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each input bit affects every output bit."""
    values = values.astype(np.uint64) + MULTIPLIER
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_table(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers, reproducible across machines and NumPy versions."""
    return splitmix64(np.arange(np.prod(shape)) + (seed << 32)).reshape(shape)


def jump_hash(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each key to a bucket using jump consistent hashing.

    Each key seeds a generator of increasingly sparse bucket counts at which it jumps to the newest
    bucket. All keys are processed together until each one's next jump would be out of range. See
    Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm".
    """
    result = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        next_bucket = (result[active] + 1.0) * (2.0**31 / ((state >> 33) + 1.0))
        in_range = next_bucket < buckets
        active, state = active[in_range], state[in_range]
        result[active] = next_bucket[in_range]
    return result
