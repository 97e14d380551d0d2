"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of token ids.

Each id is split into chunks, low bits first. Level 0 stores the first chunk of every id, level 1
the second chunk of the ids that need one, and so on. Each level's continuation bitmap marks the ids
with more chunks. The number of set bits before an id (its rank) is its index in the next level. A
rank directory makes this lookup constant-time, allowing random access without decoding other ids.

A segment has the following layout, with all numbers stored as little-endian uint32:

    header: "DAC1", the level count, and each level's chunk width in bits and chunk count
    per level: the chunks; then, except on the last level, the bitmap and the rank directory

Nibbles and bits are packed least significant first. The directory stores every 512th bit's rank.
"""

import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tallywatch.llm.vocabularies import ID

# BPE assigns the lowest ids to the most frequent tokens, so many ids fit in 8 or 12 bits.
CHUNK_WIDTHS = (8, 4, 4, 4, 4, 8)

_MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sI")
_LEVEL = struct.Struct("<II")
_RANK_STEP = 512


def encode_segment(ids: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode token ids as a binary segment, omitting unused levels."""
    if not set(widths) <= {4, 8} or sum(widths) < 32:
        raise ValueError("chunks are 4 or 8 bits wide and must cover 32 bits")
    levels, sections = [], []
    for width in widths:
        chunks = ids.astype(np.uint8)
        if width == 4:
            nibbles = np.pad(chunks & 15, (0, len(chunks) % 2))
            chunks = nibbles[::2] | nibbles[1::2] << 4
        levels.append(_LEVEL.pack(width, len(ids)))
        sections.append(chunks)
        high_bits = ids >> width
        has_next = high_bits != 0
        continued_indices = np.flatnonzero(has_next)
        if not len(continued_indices):
            break
        ranks = np.searchsorted(continued_indices, np.arange(0, len(ids), _RANK_STEP))
        sections += [np.packbits(has_next, bitorder="little"), ranks.astype(ID)]
        ids = high_bits[continued_indices]
    return b"".join([_HEADER.pack(_MAGIC, len(levels)), *levels, *map(bytes, sections)])


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int

    @property
    def bitmap_at(self) -> int:
        return self.chunks_at + _ceil_div(self.count * self.width, 8)

    @property
    def ranks_at(self) -> int:
        return self.bitmap_at + _ceil_div(self.count, 8)

    @property
    def end(self) -> int:
        return self.ranks_at + ID.itemsize * _ceil_div(self.count, _RANK_STEP)


class Segment:
    """Random-access reader for the segment at ``offset`` in a file. Reads only the required bytes.

    ``read_at(size, offset)`` must return bytes from the file, like PyArrow's method of that name.
    """

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        magic, num_levels = _HEADER.unpack(read_at(_HEADER.size, offset))
        if magic != _MAGIC:
            raise ValueError(f"no segment starts at byte {offset}")
        level_table = read_at(num_levels * _LEVEL.size, offset + _HEADER.size)
        self._read_at = read_at
        self._levels: list[_Level] = []
        offset += _HEADER.size + len(level_table)
        for width, num_chunks in _LEVEL.iter_unpack(level_table):
            self._levels.append(_Level(width, num_chunks, offset))
            offset = self._levels[-1].end

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        return int(self.read(index, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` consecutive ids beginning at index ``start``."""
        if not 0 <= start <= start + count <= len(self):
            raise IndexError(f"ids {start} to {start + count} of {len(self)}")
        return self._values(0, start, count)

    def _values(self, depth: int, start: int, count: int) -> np.ndarray:
        """Decode a range of chunks at level ``depth``, adding the high bits from deeper levels."""
        if not count:
            return np.zeros(0, ID)
        level = self._levels[depth]
        values = self._chunks(level, start, count).astype(ID)
        if level is not self._levels[-1]:
            rank_block, bit_offset = divmod(start, _RANK_STEP)
            block_offset = level.bitmap_at + rank_block * _RANK_STEP // 8
            bitmap = self._bytes(block_offset, _ceil_div(bit_offset + count, 8))
            has_next = np.unpackbits(
                bitmap, count=bit_offset + count, bitorder="little"
            ).view(bool)
            (rank,) = self._bytes(
                level.ranks_at + rank_block * ID.itemsize, ID.itemsize
            ).view(ID)
            indices = np.flatnonzero(has_next[bit_offset:])
            next_start = int(rank) + int(np.count_nonzero(has_next[:bit_offset]))
            values[indices] |= (
                self._values(depth + 1, next_start, len(indices)) << level.width
            )
        return values

    def _chunks(self, level: _Level, start: int, count: int) -> np.ndarray:
        if level.width == 8:
            return self._bytes(level.chunks_at + start, count)
        byte, nibble = divmod(start, 2)
        packed = self._bytes(level.chunks_at + byte, _ceil_div(nibble + count, 2))
        return np.stack([packed & 15, packed >> 4], axis=1).ravel()[
            nibble : nibble + count
        ]

    def _bytes(self, offset: int, size: int) -> np.ndarray:
        return np.frombuffer(self._read_at(size, offset), np.uint8, size)


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)
