"""Edit distances of many pairs of texts at a time, as far as a limit.

The columns of the distance tables are kept as differences between neighbours, 64 of them in the bits of
one integer, and one numpy operation advances all pairs. Only cells near the diagonal can be within the
limit; the others are left out, and so is a pair as soon as all its cells exceed the limit.
"""

from __future__ import annotations

import numpy as np

from conversio.llm import arrays

#: Pairs that advance together, and columns between two looks for pairs that are over the limit.
PAIRS, LOOK = 1024, 16
#: Bytes of the largest table of the places of symbols.
TABLE_BYTES = 1 << 25
#: Kinds of three successive characters that are told apart.
TRIPLE_KINDS = 4096
#: Kinds of words that are told apart, and characters whose words are hashed together.
WORD_KINDS, HASHED_CHARACTERS = 1024, 1 << 15

_ALL, _ONE, _TOP = ~np.uint64(0), np.uint64(1), np.uint64(63)


class Texts:
    """Texts as numbers of their characters, one after the other."""

    def __init__(self, texts: list[str]):
        self.size = np.array([len(t) for t in texts], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        used = np.zeros(0x110000, dtype=bool)
        used[self.codes] = True
        self.symbols = int(used.sum())
        self.data = (np.cumsum(used, dtype=np.int32) - 1)[self.codes]

    def places(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For all characters of some texts: which text, counted from 0, and the place in it."""
        size = self.size[which]
        row = np.repeat(np.arange(len(which)), size)
        return row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)

    def triple_bits(self, wanted: np.ndarray) -> np.ndarray:
        """Whether each wanted text has each three successive characters an odd number of times, by their hashes.

        An edit takes away three of them at most and adds three, so no more bits differ between two
        texts than six times their edit distance. The bits of other texts are not set.
        """
        bits = np.zeros((len(self.size), TRIPLE_KINDS // 64), dtype=np.uint64)
        wanted = np.flatnonzero(wanted)
        for low in range(0, len(wanted), 512):
            which = wanted[low : low + 512]
            row, place = self.places(which)
            inner = np.flatnonzero(place < self.size[which][row] - 2)
            row, at = row[inner], self.start[which][row[inner]] + place[inner]
            codes = self.codes[at].astype(np.uint64) << np.uint64(42) ^ self.codes[at + 1].astype(np.uint64) << np.uint64(21) ^ self.codes[at + 2]
            kind = (arrays.mix(codes) % np.uint64(TRIPLE_KINDS)).astype(np.int64)
            odd = np.bincount(row * TRIPLE_KINDS + kind, minlength=len(which) * TRIPLE_KINDS).astype(np.uint8) & 1
            bits[which] = np.packbits(odd).view(np.uint64).reshape(len(which), -1)
        return bits

    def word_bits(self) -> tuple[np.ndarray, np.ndarray]:
        """The words of each text as bits, by their hashes, and how many words it has."""
        bits, count = np.zeros((len(self.size), WORD_KINDS // 64), dtype=np.uint64), np.zeros(len(self.size), dtype=np.int64)
        ends, low = self.start + self.size, 0
        while low < len(ends):
            # A few texts at a time, whose working arrays stay in the processor's cache.
            high = max(low + 1, int(np.searchsorted(ends, self.start[low] + HASHED_CHARACTERS, side="right")))
            bits[low:high], count[low:high] = self._word_bits(low, high)
            low = high
        return bits, count

    def _word_bits(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        start, codes = self.start[low:high] - self.start[low], self.codes[self.start[low] : self.start[high - 1] + self.size[high - 1]]
        bits = np.zeros((high - low, WORD_KINDS), dtype=bool)
        begins = np.zeros(len(codes) + 1, dtype=bool)
        begins[start] = True
        solid = codes != 32
        begins[1:-1] |= ~solid[:-1]
        first = np.flatnonzero(begins[:-1] & solid)
        which = np.searchsorted(start, first, side="right") - 1
        if len(first):
            # Blanks after a word add nothing to its hash.
            place = np.arange(len(solid)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(solid)]])))
            letters = np.where(solid, arrays.mix(codes.astype(np.uint64) << np.uint64(32) ^ place.astype(np.uint64)), np.uint64(0))
            bits[which, (arrays.mix(np.add.reduceat(letters, first)) % np.uint64(WORD_KINDS)).astype(np.int64)] = True
        return np.packbits(bits, axis=1).view(np.uint64), np.bincount(which, minlength=high - low)


def _lowest(up: np.ndarray, down: np.ndarray, bottom: np.ndarray, row: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """A lower bound of the distance through any of the 64 cells above ``bottom``, the first of which is ``row``.

    ``ahead`` is the row from which the rest could be equal.
    """
    value = bottom - np.bitwise_count(up) + np.bitwise_count(down)
    least = np.full(value.shape[1], np.inf)
    for k in range(0, 64, 16):
        part = np.uint64(0xFFFF << k)
        after = value + np.bitwise_count(up & part) - np.bitwise_count(down & part)
        rest = np.maximum(np.maximum(ahead - (row + k + 16), row + k - ahead), 0)
        least = np.minimum(least, ((value + after - 16) / 2 + rest).min(axis=0))
        value = after
    return least


def within(texts: Texts, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether the edit distance of each pair is at most ``most``; the lengths may differ by no more.

    In each step, every 64 rows of the tables are one column behind those above them, so that what
    these pass down is there and all rows advance in one operation.
    """
    found = np.zeros(len(a), dtype=bool)
    own, pattern = np.unique(a, return_inverse=True)
    words = int(texts.size[own].max() + 63) // 64
    row, place = texts.places(own)
    table = np.zeros(len(own) * texts.symbols * words, dtype=np.uint64)
    np.add.at(table, (row * texts.symbols + texts.data[texts.start[own][row] + place]) * words + place // 64, _ONE << (place % 64).astype(np.uint64))

    pair, base, start = np.arange(len(a)), pattern * texts.symbols, texts.start[b]
    m, n = texts.size[a], texts.size[b]
    ends = n + (m - 1) // 64
    stops, reach = set(ends.tolist()), int(most.max())
    up, down = np.full((words, len(a)), _ALL), np.zeros((words, len(a)), dtype=np.uint64)
    rise, fall = np.zeros((2, words + 1, len(a)), dtype=np.uint64)
    bottom = np.full((words, len(a)), 64)
    word = np.arange(words)[:, None]
    first, last = 0, 1
    for step in range(1, int(ends.max()) + 1):
        while last < words and step > last and 64 * last <= step - last + reach:
            bottom[last] = bottom[last - 1] + 64 - rise[last].view(np.int64) + fall[last].view(np.int64)
            last += 1
        while 64 * (first + 1) < step - first - reach:
            first += 1
        # What the rows above pass down; from outside the table or the limit, one more in each column.
        rise[first], fall[first] = 1, 0
        now, w = slice(first, last), word[first:last]
        p, q, above, below = up[now], down[now], rise[now], fall[now]
        same = table.take((base + texts.data.take(start + (step - 1 - w), mode="clip")) * words + w)
        level = same | q
        same |= below
        cross = (((same & p) + p) ^ p) | same
        more, less = q | ~(cross | p), p & cross
        next_rise, next_fall = more >> _TOP, less >> _TOP
        more, less = more << _ONE | above, less << _ONE | below
        up[now], down[now] = less | ~(level | more), more & level
        rise[first + 1 : last + 1], fall[first + 1 : last + 1] = next_rise, next_fall
        bottom[now] += next_rise.view(np.int64) - next_fall.view(np.int64)
        if step in stops:
            done = np.flatnonzero(ends == step)
            w, rest = (m[done] - 1) // 64, (m[done] % 64).astype(np.uint64)
            under = np.where(rest > 0, _ALL << rest, np.uint64(0))
            distance = bottom[w, done] - np.bitwise_count(up[w, done] & under) + np.bitwise_count(down[w, done] & under)
            found[pair[done]] = distance <= most[done]
        if step % LOOK == 0 and step > words:
            w = word[first:last]
            # A path may leave the cells between two of these rows, which makes a difference of two at most.
            stay = (ends > step) & (_lowest(up[now], down[now], bottom[now], 64 * w, m - n + step - w) - 2 <= most)
            if not stay.any():
                break
            if not stay.all():
                pair, base, start, m, n, ends, most = (x[stay] for x in (pair, base, start, m, n, ends, most))
                up, down, bottom, rise, fall = (x[:, stay] for x in (up, down, bottom, rise, fall))
    return found


def runs(texts: Texts, b: np.ndarray, most: float) -> list[tuple[int, int]]:
    """Cut pairs, in order of the length of ``b``, into runs of similar length that fit in memory."""
    size, cuts = texts.size[b], [0]
    while cuts[-1] < len(b):
        low = cuts[-1]
        high = int(np.searchsorted(size, size[low] * 1.2 + 16, side="right"))
        words = int(size[min(high, len(b)) - 1] / (1 - most)) // 64 + 2
        cuts.append(min(high, low + min(PAIRS, max(1, TABLE_BYTES // (8 * words * texts.symbols)))))
    return list(zip(cuts, cuts[1:]))
