"""A numpy hash table from non-negative 64-bit keys to 64-bit values, read and filled in bulk."""

from __future__ import annotations

import numpy as np

_FREE = np.int64(-1)


class PairTable:
    """Open addressing with linear probing; an absent key gives ``missing``."""

    def __init__(self, missing: int = -1, slots: int = 1 << 16):
        self.missing = missing
        self.used = 0
        self._allocate(slots)

    def _allocate(self, slots: int) -> None:
        self.keys = np.full(slots, _FREE)
        self.values = np.full(slots, self.missing, dtype=np.int64)
        self.shift = np.uint64(64 - slots.bit_length() + 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are not in the table yet."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            full = self.keys != _FREE
            keys, values = np.r_[self.keys[full], keys], np.r_[self.values[full], values]
            self.used = 0
            self._allocate(1 << (4 * len(keys)).bit_length())
        self.used += len(keys)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == _FREE
            self.keys[slot[free]] = keys[free]
            won = free & (self.keys[slot] == keys)
            self.values[slot[won]] = values[won]
            keys, values, slot = keys[~won], values[~won], (slot[~won] + 1) & (len(self.keys) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = self.keys[slot]
        out = self.values[slot]
        rest = np.flatnonzero((found != keys) & (found != _FREE))
        out[found == _FREE] = self.missing
        while len(rest):
            slot_r = slot[rest] = (slot[rest] + 1) & (len(self.keys) - 1)
            found = self.keys[slot_r]
            out[rest] = np.where(found == keys[rest], self.values[slot_r], self.missing)
            rest = rest[(found != keys[rest]) & (found != _FREE)]
        return out
