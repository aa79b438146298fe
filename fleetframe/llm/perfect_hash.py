"""A minimal perfect hash of 128-bit keys, for indexing the entries of one shard.

The construction follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive
Key Sets" (2017). Keys are hashed into a bit array. Collision-free keys set their bit, and colliding
keys are rehashed at the next level. A key's slot is its rank: the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

NOT_FOUND = -1

_CELLS_PER_KEY = 2
_WORD_BITS = 64
# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class PerfectHash:
    """Maps the distinct rows of an ``(n, 2)`` int64 array to consecutive slots without sorting.

    Slots start at 0, and ``keys`` holds the key of each slot.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys[:0]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(keys):
            n_cells = (_CELLS_PER_KEY * len(keys) // _WORD_BITS + 1) * _WORD_BITS
            cells = _hash_to_cells(keys, len(self._levels), n_cells)
            cell_keys = np.zeros((n_cells, 2), np.int64)
            is_singleton = np.zeros(n_cells, bool)
            cell_keys[cells], is_singleton[cells] = keys, True
            is_singleton[cells[(cell_keys[cells] != keys).any(axis=1)]] = False

            words = np.packbits(is_singleton, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (words, len(self.keys) + np.cumsum(popcounts) - popcounts)
            )
            self.keys = np.concatenate([self.keys, cell_keys[is_singleton]])
            keys = keys[~is_singleton[cells]]

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or NOT_FOUND if it is absent."""
        slots = np.full(len(keys), NOT_FOUND)
        pending = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_idx, bit_idx = np.divmod(
                _hash_to_cells(keys[pending], level, len(words) * _WORD_BITS),
                _WORD_BITS,
            )
            prefix_bits = words[word_idx] << (_WORD_BITS - 1 - bit_idx)
            is_set = prefix_bits >> (_WORD_BITS - 1) == 1
            candidate_slots = (
                rank_offsets[word_idx[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            is_match = (self.keys[candidate_slots] == keys[pending[is_set]]).all(axis=1)
            slots[pending[is_set]] = np.where(is_match, candidate_slots, NOT_FOUND)
            pending = pending[~is_set]
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    high, low = keys.astype(np.uint64).T
    return _mix64(high ^ _mix64(low + np.uint64(level))) % np.uint64(n_cells)


def _mix64(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ values >> np.uint64(shift)) * np.uint64(multiplier)
    return values
