"""A compressed full-text index over word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

_U = np.uint64


class BitRank:
    """A bit vector that counts the ones before any position; takes 1.5 bits per bit."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, dtype=bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(ones, dtype=np.int32) - ones

    def __call__(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (_U(1) << (at & 63).astype(np.uint64)) - _U(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts how often a symbol occurs before a position, in one step per bit of the symbol."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.bits = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        self.levels: list[tuple[BitRank, int]] = []
        for bit in self.bits:
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((BitRank(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = self._descend(np.arange(n_symbols), np.zeros(n_symbols, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, (rank, zeros) in zip(self.bits, self.levels, strict=True):
            ones = rank(at)
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbols, at) - self.first[symbols]


class FMIndex:
    """An index of the given sequences of words.

    ``length`` is the length up to which matches are followed: a match that has
    reached it drops its last word before it goes on, as matching statistics do.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray, length: int) -> None:
        n_sequences = len(bounds) - 1
        _, codes = np.unique(words, return_inverse=True)
        # Each sequence ends in a mark of its own, so no match runs across and no two suffixes are equal.
        text = np.insert(codes + n_sequences, bounds[1:], np.arange(n_sequences))
        self.starts = bounds[:-1] + np.arange(n_sequences)
        self.text, self.length = text, length
        longest = int(np.diff(bounds).max()) + 1
        ranks = [text]
        while 1 << (len(ranks) - 1) < max(longest, length):
            step = 1 << (len(ranks) - 1)
            later = np.append(ranks[-1][step:], np.zeros(min(step, len(text)), dtype=np.int64))[: len(text)]
            ranks.append(np.unique(ranks[-1] * np.int64(len(text) + n_sequences + 1) + later, return_inverse=True)[1])
        order = np.argsort(ranks[-1], kind="stable")
        self.order = order
        n_symbols = int(text.max()) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.tree = WaveletTree(text[order - 1], n_symbols)

        # Where suffixes stop agreeing on their first `length - 1` words.
        new = np.zeros(len(order), dtype=bool)
        new[0] = True
        done = 0
        for k in range(len(ranks) - 1, -1, -1):
            if (length - 1) >> k & 1:
                at = np.minimum(order + done, len(order) - 1)
                new[1:] |= ranks[k][at[1:]] != ranks[k][at[:-1]]
                done += 1 << k
        group = np.cumsum(new) - 1
        cuts = np.append(np.flatnonzero(new), len(order))
        self.shorter_low, self.shorter_high = cuts[group], cuts[group + 1]

    def occurrences(self, weights: np.ndarray) -> list[np.ndarray]:
        """For each indexed sequence, how often each of its runs of ``length`` words occurs.

        Streams all sequences backwards at once. Sequence ``i`` counts
        ``weights[i]`` times.
        """
        sizes = np.diff(np.append(self.starts, len(self.text))) - 1
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        weight = np.concatenate([[0], np.cumsum(weights[owner[self.order]])])
        found = np.zeros(len(self.text), dtype=np.int64)
        low = np.zeros(len(sizes), dtype=np.int64)
        high = np.full(len(sizes), len(self.text), dtype=np.int64)
        for done in range(int(sizes.max())):
            on = np.flatnonzero(sizes > done)
            at = self.starts[on] + sizes[on] - 1 - done
            a, b = low[on], high[on]
            if done >= self.length:
                a, b = self.shorter_low[a], self.shorter_high[a]
            symbol = self.text[at]
            low[on] = a = self.smaller[symbol] + self.tree.count(symbol, a)
            high[on] = b = self.smaller[symbol] + self.tree.count(symbol, b)
            if done >= self.length - 1:
                found[at] = weight[b] - weight[a]
        return [found[s : s + max(0, n - self.length + 1)] for s, n in zip(self.starts, sizes, strict=True)]
