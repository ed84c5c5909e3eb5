"""Directly addressable codes: token ids of unequal size, each readable without its neighbours.

An id is cut into bytes, lowest first. Level 0 holds the first byte of every id; a bitmap marks
the ids that go on, and level 1 holds the second byte of just those, and so on. The position in
the next level is the number of marks before it: a rank directory gives that number for every
512 marks, and the rest are counted in at most 64 bytes.

A file holds, all little-endian: the magic `DACTOK01`; the numbers of documents, ids and levels;
the byte length of every section; then the sections: document ids (int64), start of each
document's ids and one end (int64), and for each level its bytes, marks and directory (int64).
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np

MAGIC = b"DACTOK01"
RANK_BYTES = 64


def _sections(ids: np.ndarray) -> list[np.ndarray]:
    rest, sections = ids.astype(np.uint32), []
    while True:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        marks = np.pad(marks, (0, -len(marks) % RANK_BYTES))
        in_block = np.bitwise_count(marks).reshape(-1, RANK_BYTES).sum(axis=1, dtype=np.int64)
        sections += [(rest & 255).astype(np.uint8), marks, np.concatenate([[0], np.cumsum(in_block)]).astype("<i8")]
        if not more.any():
            return sections
        rest = rest[more] >> 8


def write_codes(out: BinaryIO, doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> None:
    """Write documents: document i has doc_ids[i] and ids[starts[i]:starts[i + 1]]."""
    sections = [doc_ids.astype("<i8"), starts.astype("<i8"), *_sections(ids)]
    head = [len(doc_ids), len(ids), (len(sections) - 2) // 3, *(s.nbytes for s in sections)]
    out.write(MAGIC + np.array(head, "<i8").tobytes())
    for section in sections:
        out.write(section.tobytes())


class CodeFile:
    """Reads documents or single ids from a seekable file, touching only the bytes they need."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        file.seek(0)
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a file of directly addressable token ids")
        self.documents, self.ids, self.levels = (int(x) for x in np.frombuffer(file.read(24), "<i8"))
        sizes = np.frombuffer(file.read(8 * (2 + 3 * self.levels)), "<i8")
        self.at = file.tell() + np.concatenate([[0], np.cumsum(sizes)])

    def _read(self, section: int, kind: str, first: int, count: int) -> np.ndarray:
        size = np.dtype(kind).itemsize
        self.file.seek(int(self.at[section]) + first * size)
        return np.frombuffer(self.file.read(count * size), kind)

    def doc_ids(self) -> np.ndarray:
        return self._read(0, "<i8", 0, self.documents)

    def starts(self) -> np.ndarray:
        return self._read(1, "<i8", 0, self.documents + 1)

    def _rank(self, level: int, position: int) -> int:
        """Number of marks before `position`."""
        block, inside = divmod(position, 8 * RANK_BYTES)
        before = int(self._read(4 + 3 * level, "<i8", block, 1)[0])
        marks = np.unpackbits(self._read(3 + 3 * level, "u1", block * RANK_BYTES, (inside + 7) // 8), bitorder="little")
        return before + int(marks[:inside].sum())

    def read(self, first: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids at positions first to stop - 1."""
        values = self._read(2 + 3 * level, "u1", first, stop - first).astype(np.uint32)
        if level + 1 < self.levels and stop > first:
            marks = np.unpackbits(self._read(3 + 3 * level, "u1", first // 8, (stop + 7) // 8 - first // 8), bitorder="little")
            on = np.flatnonzero(marks[first % 8:first % 8 + stop - first])
            if len(on):
                begin = self._rank(level, first)
                values[on] |= self.read(begin, begin + len(on), level + 1) << 8
        return values

    def token(self, position: int) -> int:
        """One id by its position in the file."""
        if not 0 <= position < self.ids:
            raise IndexError(position)
        return int(self.read(position, position + 1)[0])
