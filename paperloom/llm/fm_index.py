"""A run-length compressed FM-index over the word ids of one shard.

Based on Ferragina and Manzini 2000, with the run-length encoding of Mäkinen and Navarro 2005 and the matching
statistics of Ohlebusch, Gog and Kügel 2010. Every operation is vectorized, so a whole batch of query texts
is searched at once.
"""

import numpy as np

from paperloom.llm.batches import offsets


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_through = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position, and the bit at that position."""
        word_idx = positions >> 6
        high_bits = self.words[word_idx] >> (positions & 63).view(np.uint64)
        return self.ones_through[word_idx] - np.bitwise_count(high_bits), (
            high_bits & 1
        ).astype(bool)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, in the pointerless layout of Claude and Navarro 2012.

    Levels start at the least significant bit, so the leaves are in stable sort order.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for level in range((n_symbols - 1).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append((BitVector(bits), len(bits) - np.count_nonzero(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's rank at the given position, and whether the symbol occurs there.

        The rank counts all entries with a smaller symbol, plus occurrences of the symbol before the position.
        """
        present = np.ones(positions.shape, bool)
        for level, (bits, n_zeros) in enumerate(self.levels):
            query_bits = (symbols >> level & 1).astype(bool)
            n_ones, stored_bits = bits.rank(positions)
            positions = np.where(query_bits, n_zeros + n_ones, positions - n_ones)
            present &= stored_bits == query_bits
        return positions, present


class RangeMinimum:
    """A sparse table for range minimum queries, storing the minima of all ranges of power-of-two length."""

    def __init__(self, values: np.ndarray):
        self.table = np.zeros(
            (len(values).bit_length(), len(values)), np.min_scalar_type(values.max())
        )
        self.table[0] = values
        for level, (prev_row, next_row) in enumerate(zip(self.table, self.table[1:])):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=next_row[: -(1 << level)],
            )

    def least(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        level = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self.table[level, starts], self.table[level, stops - (1 << level)]
        )

    def nearest_below(
        self, left: np.ndarray, right: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move ``left`` and ``right`` outwards to the nearest positions with values below ``threshold``.

        The first and last values of the array must be below ``threshold``.
        """
        for level in reversed(range(len(self.table))):
            step, minima = 1 << level, self.table[level]
            left = left - step * (minima[np.maximum(left - step + 1, 0)] >= threshold)
            right = right + step * (minima[right] >= threshold)
        return left, right


class FMIndex:
    """An FM-index over concatenated texts of the given ``sizes``, with symbols in ``[1, n_symbols)``.

    The texts themselves are not stored. Each text has a zero-based ordinal, indexed in ``self.turns``, so that a
    search can be restricted to earlier texts.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        ordinals: np.ndarray,
        n_symbols: int,
    ):
        text = np.insert(symbols, offsets(sizes)[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        bwt = text[suffix_array - 1]
        is_run_start = np.diff(bwt, prepend=-1, append=-1) != 0
        self.size = len(text)
        self.run_starts = np.flatnonzero(is_run_start)
        self.run_ends = BitVector(is_run_start[1:])
        run_heads = bwt[self.run_starts[:-1]]
        self.heads = WaveletTree(run_heads, n_symbols)
        self.sorted_run_starts = offsets(
            np.diff(self.run_starts)[np.argsort(run_heads, kind="stable")]
        )
        self.shared = RangeMinimum(lcp)
        self.turns = RangeMinimum(np.repeat(ordinals, sizes + 1)[suffix_array])

    def prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step. ``intervals`` has a row of suffix array starts and a row of stops."""
        runs, _ = self.run_ends.rank(intervals)
        sorted_runs, in_matching_run = self.heads.rank(symbols, runs)
        return self.sorted_run_starts[sorted_runs] + in_matching_run * (
            intervals - self.run_starts[runs]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        ordinals: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query text.

        Only indexed texts with a lower ordinal can match. Lengths below ``min_length`` are reported as 0, so
        the search of a text stops as soon as it cannot reach that length.
        """
        lengths = np.zeros(len(symbols), np.int64)
        starts = offsets(sizes)[:-1]
        cursors = offsets(sizes)[1:]
        n_matched = np.zeros(len(sizes), np.int64)
        intervals = np.repeat([[0], [self.size]], len(sizes), axis=1)
        while len(
            active := np.flatnonzero(
                (cursors > starts) & (cursors - starts + n_matched >= min_length)
            )
        ):
            next_intervals = self.prepend(
                symbols[cursors[active] - 1], intervals[:, active]
            )
            found = next_intervals[0] < next_intervals[1]
            found[found] = (
                self.turns.least(*next_intervals[:, found]) < ordinals[active[found]]
            )
            unmatched = n_matched[active] == 0
            to_extend = active[found]
            to_skip = active[~found & unmatched]
            to_shorten = active[~found & ~unmatched]

            intervals[:, to_extend] = next_intervals[:, found]
            n_matched[to_extend] += 1
            cursors[to_extend] -= 1
            lengths[cursors[to_extend]] = n_matched[to_extend]
            cursors[to_skip] -= 1
            intervals[:, to_shorten], n_matched[to_shorten] = self._shorten(
                *intervals[:, to_shorten]
            )
        return np.where(lengths >= min_length, lengths, 0)

    def _shorten(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval and length of each match: its longest prefix shared by more suffixes."""
        length = np.maximum(self.shared.table[0, starts], self.shared.table[0, stops])
        parent_intervals = self.shared.nearest_below(
            starts, stops, np.maximum(length, 1)
        )
        return np.where(length > 0, parent_intervals, [[0], [self.size]]), length


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array with 0 at both ends.

    Each 0 in ``text`` is treated as a unique terminator, so the number of rounds depends only on the longest text.
    """
    is_terminator = text == 0
    keys = np.where(
        is_terminator, np.cumsum(is_terminator), text + np.count_nonzero(is_terminator)
    )
    ranks = []
    while True:
        suffix_array = np.argsort(keys)
        rank = np.empty(len(text), np.int32)
        rank[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=-1) != 0)
        if rank[suffix_array[-1]] == len(text):
            break
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1)
