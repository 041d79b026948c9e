"""Helpers for tasks that work on Arrow batches of texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Ranges of rows that exceed ``max_bytes`` by one text at most. They keep work arrays in the cache."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive ranges starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, one after another."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


class Words(NamedTuple):
    """The words of several texts. Text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.

    In ``data`` each word is followed by one space, and word ``w`` begins at byte ``starts[w]``.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> "Words":
        spaced = [b" ".join([*text.split(), b""]) for text in texts]
        data = b"".join(spaced)
        starts = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1]
        )
        return cls(
            data,
            starts,
            np.searchsorted(starts, offsets(np.fromiter(map(len, spaced), np.int64))),
        )

    def phrases(self, first: np.ndarray, size: np.ndarray) -> list[bytes]:
        """For each pair, ``size`` words from word ``first`` on, joined by spaces."""
        data = self.data
        starts = self.starts[first]
        ends = self.starts[first + size] - 1
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
