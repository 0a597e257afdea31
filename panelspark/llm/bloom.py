"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

Each count is quantised to a level on a logarithmic scale, and the key is inserted once per level up to its own.
A lookup probes successive levels until the first miss. Counts are therefore never underestimated beyond the
quantisation error, and each level of overestimation requires an additional false positive.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np

from panelspark.llm.hashing import mix64, hash_to_bucket

# All bits of an entry are in one 64-bit word, so a probe needs a single memory access. At 16 bits per entry,
# setting five bits gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 5


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Filter configuration. The filter data is a separate array of 64-bit words; keys are 64-bit hashes."""

    base: float = 2**0.5
    bits_per_entry: int = 16

    def __post_init__(self):
        if self.base < 1.01 or self.bits_per_entry < 4:
            raise ValueError(
                "A filter needs a base of at least 1.01 and at least 4 bits per entry."
            )

    def thresholds(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        return np.unique(
            np.ceil(
                np.round(self.base ** np.arange(ceil(log(2**62, self.base)) + 2), 6)
            )
        )

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a bit array sized for the given distinct keys and their counts."""
        levels = np.searchsorted(self.thresholds(), counts, "right")
        bit_array = np.zeros(
            max(1, ceil(levels.sum() * self.bits_per_entry / 64)), np.uint64
        )
        while len(keys):
            keys = mix64(keys)
            np.bitwise_or.at(
                bit_array,
                hash_to_bucket(keys, len(bit_array)),
                _compute_bit_masks(keys),
            )
            keys = keys[levels > 1]
            levels = levels[levels > 1] - 1
        return bit_array

    def counts(self, bit_array: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of its level's range, or 0 if the key is absent."""
        thresholds = self.thresholds()
        counts = np.zeros(len(keys))
        active_indices = np.arange(len(keys))
        for midpoint in (thresholds[:-1] + thresholds[1:] - 1) / 2:
            keys = mix64(keys)
            masks = _compute_bit_masks(keys)
            is_present = (
                bit_array[hash_to_bucket(keys, len(bit_array))] & masks == masks
            )
            keys = keys[is_present]
            active_indices = active_indices[is_present]
            if not len(active_indices):
                break
            counts[active_indices] = midpoint
        return counts


def _compute_bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for i in range(BITS_PER_KEY):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return masks
