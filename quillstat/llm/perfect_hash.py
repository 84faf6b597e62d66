"""A minimal perfect hash function built from a cascade of bitmaps (Limasset et al., 2017).

Each level hashes the remaining keys into a bitmap with two bits per key, and sets the bits hit by
exactly one key. Colliding keys move to the next level. A key's slot is the rank of its bit (the
number of set bits before it), so n keys map to slots 0 to n - 1. A lookup reads fewer than two
cells on average.
"""

import numpy as np

from quillstat.llm.arrays import sizes_to_offsets, splitmix64

MAX_LEVELS = 64

# One 64-bit word of a level's bitmap, with the number of set bits in all preceding cells.
CELL_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<u4")])


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the hash for distinct 64-bit keys, returning the cell count per level and all cells."""
    widths = np.zeros(MAX_LEVELS, "<u4")
    bitmaps = [np.empty(0, "<u8")]
    for level in range(MAX_LEVELS):
        if not len(keys):
            break
        widths[level] = width = -(-2 * len(keys) // 64)
        positions = _bit_positions(keys, level, width)
        is_unique = np.bincount(positions, minlength=64 * width) == 1
        bitmaps.append(np.packbits(is_unique, bitorder="little").view("<u8"))
        keys = keys[~is_unique[positions]]
    if len(keys):
        raise ValueError("the keys of a perfect hash function must be distinct")

    cells = np.zeros(widths.sum(), CELL_DTYPE)
    cells["bits"] = np.concatenate(bitmaps)
    cells["rank"] = sizes_to_offsets(np.bitwise_count(cells["bits"]))[:-1]
    return widths, cells


def lookup_slots(keys: np.ndarray, widths: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the slot of each key. An unknown key maps to -1 or to another key's slot.

    ``cells`` can be any object that supports array indexing, such as a file-backed view.
    """
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    for level, (width, offset) in enumerate(
        zip(widths.tolist(), sizes_to_offsets(widths))
    ):
        if not width or not len(pending):
            break
        positions = _bit_positions(keys[pending], level, width)
        cell = cells[offset + positions // 64]
        bit = np.uint64(1) << (positions % 64).astype(np.uint64)
        is_set = cell["bits"] & bit != 0
        ranks = cell["rank"] + np.bitwise_count(cell["bits"] & (bit - np.uint64(1)))
        slots[pending[is_set]] = ranks[is_set]
        pending = pending[~is_set]
    return slots


def _bit_positions(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    return (
        splitmix64(keys ^ splitmix64(np.array([level]))) % np.uint64(64 * width)
    ).astype(np.int64)
