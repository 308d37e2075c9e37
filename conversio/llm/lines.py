"""Fuzzy removal of repeated lines: of each group of like lines in a corpus, one occurrence stays.

Lines are normalised (lower case, words only, every digit the same) and equal ones merged. A line's
fingerprint has four to twelve blocks, by its length. Each block is the SimHash of the words that their
own hashes deal to it, so a changed word touches two blocks at most and the others still agree. Lines
that share a block, or two blocks if they are short, are compared by edit similarity, and lines linked that way form a group.
Frequent words alone can fill a block, so longer lines are compared only if they also share enough of all their words. A group's
first occurrence, by document id and line number, stays, and the other lines go from their documents.

Lines of fewer than five words count as like only if their normalised forms are equal; those shorter
than 16 bytes as well stay as they are, for they carry structure and repeat by nature. So do NULL and
empty texts. Rows with equal id and text are one document. Only ``text`` changes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conversio.llm import arrays, edits
from conversio.llm.groups import block_pairs, connected_groups, row_key, written

#: Lines with fewer words are compared by their normalised form only, and not at all if they have fewer bytes too.
MIN_WORDS, MIN_BYTES = 5, 16
SIMILARITY = 0.8
#: Blocks of a fingerprint: few below MIDDLE_WORDS words, many from LONG_WORDS on.
FEW_BLOCKS, MIDDLE_BLOCKS, MANY_BLOCKS = 4, 6, 12
MIDDLE_WORDS, LONG_WORDS = 13, 60
#: Words that have fewer bytes together say too little about a line.
BLOCK_BYTES = 6
BLOCK_LINES = 2000
#: Shares of all blocks that are looked through one at a time for blocks of several lines.
BLOCK_SHARES = 1 << 12
#: Share of their words that lines of MIDDLE_WORDS words or more have in common at least if they are compared.
SHARED_WORDS = 0.4
#: Pairs of lines that are compared one by one, pairs that are looked at together, and characters of lines that are held for it.
FEW_PAIRS = 16
PAIRS, HELD_CHARACTERS = 1 << 20, 1 << 24
#: Largest product of the numbers of words of two lines that are aligned by their words.
ALIGNED_WORDS = 1 << 26
#: How many words of two lines may be skipped until the lines agree again, fewest first.
_SKIPS = sorted(((x, y) for x in range(5) for y in range(5) if x or y), key=lambda s: (max(s), abs(s[0] - s[1])))

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 32
_PLAIN[48:58] = 48
_PLAIN_BYTES = _PLAIN.tobytes()


def normal_line(line: str) -> str:
    """The words of a line as they are compared."""
    return " ".join(line.lower().encode().translate(_PLAIN_BYTES).decode().split())


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The bits that are set in more than half of each run of hashes; ``first`` is where the runs start.

    A 64-bit sum counts several bits at once, each in a field that is wide enough for the longest run.
    """
    ends = np.append(first[1:], len(hashes))
    size = ends - first
    width = next(w for w in (8, 16, 32) if size.max(initial=0) < 1 << w)
    fields = np.uint64(sum(1 << k for k in range(0, 64, width)))
    sums, majority = np.zeros(len(hashes) + 1, dtype=np.uint64), np.zeros(len(first), dtype=np.uint64)
    half = (size // 2).astype(f"u{width // 8}")[:, None]
    for k in range(width):
        np.cumsum(hashes >> np.uint64(k) & fields, out=sums[1:])
        counts = (sums[ends] - sums[first]).view(half.dtype).reshape(len(first), -1)
        majority |= (counts > half).astype(half.dtype).view(np.uint64).ravel() << np.uint64(k)
    return majority


def block_prints(hashes: np.ndarray, size: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The keys under which each line meets others, 0 where there is none.

    ``hashes`` and ``size`` (in bytes) belong to the words, ``count`` tells how many each line has.
    """
    prints, width = np.zeros((2, len(count), MANY_BLOCKS), dtype=np.uint64)
    if not len(hashes):
        return prints
    blocks = np.select([count < MIDDLE_WORDS, count < LONG_WORDS], [FEW_BLOCKS, MIDDLE_BLOCKS], MANY_BLOCKS).astype(np.uint64)
    line = np.repeat(np.arange(len(count)), count)
    cell = line.astype(np.uint64) * np.uint64(MANY_BLOCKS) + (hashes >> np.uint64(40)) % blocks[line]
    order = np.argsort(cell << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF))
    # A word counts once in a block, or frequent ones would outvote all others.
    cell, own = cell[order], hashes[order]
    new = np.append(True, (cell[1:] != cell[:-1]) | (own[1:] != own[:-1]))
    cell, own, size = cell[new].astype(np.int64), own[new], size[order][new]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    used = cell[first]
    prints.ravel()[used] = arrays.mix(majority_bits(own, first) + (used % MANY_BLOCKS).astype(np.uint64) + np.uint64(MANY_BLOCKS) * blocks[used // MANY_BLOCKS])
    width.ravel()[used] = np.add.reduceat(size, first)
    short, (a, b) = np.flatnonzero(count < MIDDLE_WORDS), np.triu_indices(FEW_BLOCKS, 1)
    one, other = prints[short][:, a], prints[short][:, b]
    prints[short, : len(a)] = arrays.mix(one * np.uint64(3) + other + np.arange(len(a), dtype=np.uint64))
    width[short, : len(a)] = width[short][:, a] + width[short][:, b]
    return np.where(width >= BLOCK_BYTES, prints, np.uint64(0))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line numbers, hashes and fingerprints of the lines of each text that are compared.

    Of equal lines in a batch, only the first has its fingerprint.
    """
    for batch in batches:
        seen: set[int] = set()
        for first, data, bounds in arrays.pieces(pc.utf8_lower(batch.column("text"))):
            data = _PLAIN[data]
            lines, words = arrays.lines(data, bounds), arrays.words(data, bounds)
            from_word = np.searchsorted(words.start, lines.start)
            count = np.searchsorted(words.start, lines.end) - from_word
            number = np.arange(len(count)) - np.repeat(np.cumsum(lines.per_row) - lines.per_row, lines.per_row)
            size = words.end - words.start
            total = np.concatenate([[0], np.cumsum(size)])
            hashes = arrays.SegmentHasher(data)(words.start, words.end)
            prints = block_prints(hashes, size, count)
            prints[count < MIN_WORDS] = 0
            used = np.flatnonzero((count >= MIN_WORDS) | (total[from_word + count] - total[from_word] >= MIN_BYTES))
            from_word, count, row, number, prints = from_word[used], count[used], lines.row[used], number[used], prints[used]
            whole = arrays.sequence_hashes(hashes, from_word, from_word + count)
            n = len(bounds) - 1
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]).astype(np.int32)
            known = whole.tolist()
            prints[[k for k, line in enumerate(known) if line in seen or seen.add(line)]] = 0
            filled = np.concatenate([[0], np.cumsum(np.count_nonzero(prints, axis=1))]).astype(np.int32)
            blocks = pa.ListArray.from_arrays(pa.array(filled), pa.array(prints[prints != 0].view(np.int64)))
            lists = [pa.array(number.astype(np.int32)), pa.array(whole.view(np.int64)), blocks]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(first, n) for c in ("doc_id", "row_key")), *(pa.ListArray.from_arrays(pa.array(ends), x) for x in lists)],
                ["doc_id", "row_key", "number", "line", "prints"],
            )


def edit_distance(a: str, b: str, most: float = math.inf) -> int:
    """Levenshtein distance, a column of the table at a time as bits of one integer.

    Stops as soon as the distance is known to exceed ``most``, and returns a lower bound above it.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        # Each character that is left can bring the distance down by one.
        if distance - left > most:
            return distance - left
        rise, fall = rise << 1 | 1, fall << 1
        up, down = (fall | ~(same | down | rise)) & full | fall & full, rise & (same | down)
    return distance


def shared_start(a: str, b: str) -> int:
    """How many characters two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _exchange(gone: list[str], new: list[str]) -> int:
    """Edits that suffice to put some words of a text in the place of others."""
    # Where words are replaced, one blank beside them stays.
    return max(sum(map(len, gone)) + len(gone), sum(map(len, new)) + len(new)) - bool(gone and new)


def few_words_differ(a: str, b: str, most: float) -> bool:
    """Whether exchanging words is seen to turn one text into the other with at most ``most`` edits."""
    own, other = a.split(" "), b.split(" ")
    return _agree_again(own, other, most) or len(own) * len(other) <= ALIGNED_WORDS and _aligned(own, other, most)


def _agree_again(own: list[str], other: list[str], most: float) -> bool:
    """Goes through both texts once; where they differ, it goes on at the nearest word that they share again."""
    i, j, n, m = 0, 0, len(own), len(other)
    while most >= 0:
        while i < n and j < m and own[i] == other[j]:
            i, j = i + 1, j + 1
        if i == n or j == m:
            return _exchange(own[i:], other[j:]) <= most
        x, y = next(((x, y) for x, y in _SKIPS if i + x < n and j + y < m and own[i + x] == other[j + y]), (1, 1))
        most -= _exchange(own[i : i + x], other[j : j + y])
        i, j = i + x, j + y
    return False


def _aligned(own: list[str], other: list[str], most: float) -> bool:
    """Keeps a longest common subsequence of words and exchanges those between them.

    A row of the table for the subsequence is one integer, in which a bit is 0 where the length grows.
    """
    places: dict[str, int] = {}
    for k, word in enumerate(own):
        places[word] = places.get(word, 0) | 1 << k
    full = row = (1 << len(own)) - 1
    rows = [row]
    for word in other:
        same = row & places.get(word, 0)
        row = (row + same | row - same) & full
        rows.append(row)
    i, j = end, other_end = len(own), len(other)
    while i and j and most >= 0:
        if rows[j] >> i - 1 & 1:
            i -= 1
        elif not rows[j - 1] >> i - 1 & 1:
            j -= 1
        else:
            most -= _exchange(own[i:end], other[j:other_end])
            end, other_end = i, j = i - 1, j - 1
    return _exchange(own[:end], other[:other_end]) <= most


def alike(a: str, b: str, similarity: float = SIMILARITY) -> bool:
    """Whether the edit distance is small against the longer text.

    Most like lines differ in a few words, which is seen without the distance.
    """
    most = (1 - similarity) * max(len(a), len(b))
    if abs(len(a) - len(b)) > most:
        return False
    if few_words_differ(a, b, most):
        return True
    start = shared_start(a, b)
    a, b = a[start:], b[start:]
    end = shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    return max(len(a), len(b)) <= most or edit_distance(a, b, most) <= most


def alike_pairs(texts: list[str], coded: edits.Texts, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each pair of texts is alike; as ``alike``, for many pairs."""
    limit = (1 - SIMILARITY) * np.maximum(coded.size[a], coded.size[b])
    found = np.array([few_words_differ(texts[x], texts[y], most) for x, y, most in zip(a.tolist(), b.tolist(), limit.tolist())], dtype=bool)
    order = np.flatnonzero(~found)
    order = order[np.argsort(coded.size[b[order]], kind="stable")]
    for low, high in edits.runs(coded, b[order], 1 - SIMILARITY):
        part = order[low:high]
        # A few texts are compared faster one by one.
        if len(part) < FEW_PAIRS:
            found[part] = [alike(texts[x], texts[y]) for x, y in zip(a[part].tolist(), b[part].tolist())]
        else:
            found[part] = edits.within(coded, a[part], b[part], limit[part])
    return found


def _bits(combine: np.ufunc, bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits are set when those of each pair are combined."""
    counts = [np.bitwise_count(combine(bits[a[k : k + 4096]], bits[b[k : k + 4096]])).sum(axis=1, dtype=np.int32) for k in range(0, len(a), 4096)]
    return np.concatenate([np.zeros(0, dtype=np.int32), *counts])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest member of each group after links between ``a`` and ``b`` are added."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _verify_group(line: list[int], text: list[str], own: np.ndarray, across: bool | np.ndarray, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the lines that met and are alike, directly or through others.

    Lines meet within their ``group``, whose rows follow each other. Lines that are connected already
    are not compared again, so each line is compared with one other first, then with four more, and so on.
    """
    names, one, node = np.unique(np.asarray(line, dtype=np.int64), return_index=True, return_inverse=True)
    texts = [text[k] for k in one.tolist()]
    coded = edits.Texts(texts)
    size, root, (words, count) = coded.size, np.arange(len(names)), coded.word_bits()
    triples = coded.triple_bits(count < MIDDLE_WORDS)
    kinds = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
    group, across = np.zeros(len(node)) if group is None else group, np.broadcast_to(across, len(node))
    begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    begin = np.repeat(begin, np.diff(np.append(begin, len(node))))
    before = np.arange(len(node)) - begin
    total = np.concatenate([[0], np.cumsum(before)])
    low = 0
    while low < len(node):
        high = max(low + 1, int(np.searchsorted(total, total[low] + PAIRS, side="right")) - 1)
        k = np.repeat(np.arange(low, high), before[low:high])
        j = np.arange(len(k)) - (total[k] - total[low]) + begin[k]
        a, b = node[j], node[k]
        shorter, longer = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        met = np.flatnonzero((root[a] != root[b]) & (shorter >= SIMILARITY * longer) & (~across[k] | (own[j] != own[k])))
        pair = np.sort(np.maximum(a[met], b[met]) * len(names) + np.minimum(a[met], b[met]))
        pair = pair[np.diff(pair, prepend=-1) > 0]
        a, b = pair % len(names), pair // len(names)
        fewest, most = np.minimum(count[a], count[b]), np.maximum(count[a], count[b])
        near = (fewest < MIDDLE_WORDS) | (_bits(np.bitwise_and, words, a, b) >= SHARED_WORDS * np.maximum(kinds[a], kinds[b]))
        short = np.flatnonzero(most < MIDDLE_WORDS)
        near[short] = _bits(np.bitwise_xor, triples, a[short], b[short]) <= 6 * (1 - SIMILARITY) * np.maximum(size[a], size[b])[short] + 1e-6
        a, b = a[near], b[near]
        turn = np.arange(len(b)) - np.searchsorted(b, b)
        start, width = 0, 1
        while len(b) and start <= turn.max():
            now = np.flatnonzero((turn >= start) & (turn < start + width) & (root[a] != root[b]))
            like = now[alike_pairs(texts, coded, a[now], b[now])]
            root = _join(root, a[like], b[like])
            start, width = start + width, 4 * width
        low = high
    linked = np.flatnonzero(root != np.arange(len(names)))
    return list(zip(names[root[linked]].tolist(), names[linked].tolist()))


def _verify_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of whole groups, many at a time; the rows come in order of their groups."""
    held: list[pd.DataFrame] = []
    size = 0
    keys = ["print", "low", "high"]
    for batch in batches:
        held.append(batch)
        size += int(batch["text"].str.len().sum())
        if size >= HELD_CHARACTERS:
            rows = pd.concat(held, ignore_index=True)
            own = rows[keys].to_numpy()
            last = int(np.flatnonzero((own != own[-1]).any(axis=1)).max(initial=-1)) + 1
            held = [rows[last:]]
            size = int(held[0]["text"].str.len().sum())
            yield _links(rows[:last], keys)
    if held:
        yield _links(pd.concat(held, ignore_index=True), keys)


def _links(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    found: list[tuple[int, int]] = []
    if len(rows):
        own = rows[keys].to_numpy()
        group = np.cumsum(np.append(True, (own[1:] != own[:-1]).any(axis=1)))
        found = _verify_group(rows["line"].tolist(), rows["text"].tolist(), rows["own"].to_numpy(), (rows["low"] != rows["high"]).to_numpy(), group)
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text, once for every group in which they meet others."""
    for batch in batches:
        wanted = batch.column("wanted")
        lines, ends = wanted.flatten(), np.cumsum(pc.list_value_length(wanted).to_numpy(zero_copy_only=False))
        number, met = lines.field("number").to_pylist(), lines.field("met")
        texts: list[str] = []
        for text, end in zip(batch.column("text"), ends.tolist(), strict=True):
            split = text.as_py().split("\n")
            texts += [normal_line(split[k]) for k in number[len(texts) : end]]
        which, groups = pc.list_parent_indices(met), met.flatten()
        columns = [lines.field("line").take(which), pa.array(texts, pa.string()).take(which), groups.field("print"), groups.field("parts")]
        yield pa.RecordBatch.from_arrays(columns, ["line", "text", "print", "parts"])


def _dealt_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a block and its line, packed into one row for each share of the blocks."""
    for batch in batches:
        prints = batch.column("prints").flatten()
        line = batch.column("line").flatten().take(pc.list_parent_indices(prints)).to_numpy()
        block = prints.flatten().to_numpy()
        share = (block.view(np.uint64) % np.uint64(BLOCK_SHARES)).astype(np.uint16)
        order = np.argsort(share, kind="stable")
        used, count = np.unique(share, return_counts=True)
        ends = np.append(0, 16 * np.cumsum(count)).astype(np.int32)
        packed = pa.py_buffer(np.column_stack([block[order], line[order]]).tobytes())
        pairs = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(ends.tobytes()), packed])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pairs], ["share", "pairs"])


def _shared_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of blocks that several lines have; the rows come in order of their shares."""

    def several(packed: list[bytes]) -> pa.RecordBatch:
        block, line = np.frombuffer(b"".join(packed), dtype=np.int64).reshape(-1, 2).T
        order = np.argsort(block)
        block, line = block[order], line[order]
        same = block[1:] == block[:-1]
        met = np.flatnonzero(np.append(False, same) | np.append(same, False))
        met = met[np.lexsort((line[met], block[met]))]
        block, line = block[met], line[met]
        new = np.append(True, (block[1:] != block[:-1]) | (line[1:] != line[:-1]))[: len(met)]
        block, line = block[new], line[new]
        same = block[1:] == block[:-1]
        met = (np.append(False, same) | np.append(same, False))[: len(block)]
        return pa.RecordBatch.from_arrays([pa.array(block[met]), pa.array(line[met])], ["print", "line"])

    rows = ((share, pairs) for batch in batches for share, pairs in zip(*(batch.column(c).to_pylist() for c in ("share", "pairs")), strict=True))
    for _, group in groupby(rows, key=itemgetter(0)):
        yield several([pairs for _, pairs in group])


def met_lines(found: DataFrame) -> DataFrame:
    """The lines that share blocks with others, each with the blocks in which it is compared."""
    # Most blocks belong to one line only and go before anything else is done with them.
    dealt = found.select("line", "prints").mapInArrow(_dealt_blocks, "share int, pairs binary").repartition("share").sortWithinPartitions("share")
    blocks = written(dealt.mapInArrow(_shared_blocks, "print long, line long"))
    # Like lines share most of their blocks; of blocks with the same lines, one is enough.
    members = F.count("*").alias("n"), F.min("line").alias("least"), F.bit_xor("line").alias("all")
    shared = blocks.groupBy("print").agg(*members).groupBy("n", "least", "all").agg(F.min("print").alias("print"))
    shared = shared.select("print", F.ceil(F.col("n") / BLOCK_LINES).alias("parts"))
    return blocks.join(shared, "print").groupBy("line").agg(F.collect_list(F.struct("print", "parts")).alias("met"))


def like_lines(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """Groups of distinct lines that are alike: each ``node`` with its ``root``."""
    wanted = distinct.filter("met IS NOT NULL").groupBy("first.row_key").agg(F.collect_list(F.struct("line", "first.number", "met")).alias("wanted"))
    links = (
        documents.select("text", row_key().alias("row_key"))
        .join(wanted, "row_key")
        .dropDuplicates(["row_key"])
        .select("text", "wanted")
        .mapInArrow(_line_texts, "line long, text string, print long, parts long")
        .select("line", "text", "print", F.inline(block_pairs(F.col("parts"), F.col("line"))))
        .repartition("print", "low", "high")
        .sortWithinPartitions("print", "low", "high")
        .mapInPandas(_verify_groups, "a long, b long")
    )
    return connected_groups(links)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """For each document (by ``row_key``) the numbers of the lines that go."""
    keyed = documents.select("doc_id", "text", row_key().alias("row_key"))
    found = written(keyed.mapInArrow(_fingerprints, "doc_id long, row_key binary, number array<int>, line array<long>, prints array<array<long>>"))
    lines = found.select("row_key", F.col("doc_id").isNull().alias("no_id"), "doc_id", F.inline(F.arrays_zip("number", "line")))
    place = F.struct("no_id", "doc_id", "row_key", "number")
    # Most lines occur once and meet no other. They go here, where all lines are dealt by their hashes anyway.
    distinct = lines.groupBy("line").agg(F.count("*").alias("n"), F.min(place).alias("first")).join(met_lines(found), "line", "left")
    distinct = written(distinct.filter("n > 1 OR met IS NOT NULL"))
    group = like_lines(documents, distinct)
    grouped = distinct.drop("met").join(group.select(F.col("node").alias("line"), "root"), "line", "left").filter("n > 1 OR root IS NOT NULL")
    grouped = written(grouped.withColumn("root", F.coalesce("root", "line")))
    kept = grouped.groupBy("root").agg(F.min("first").alias("stays"))
    repeated = grouped.select("line", "root").join(kept, "root").select("line", F.col("stays.row_key").alias("stays_in"), F.col("stays.number").alias("stays_at"))
    gone = lines.select("row_key", "number", "line").join(repeated, "line").filter("row_key != stays_in or number != stays_at")
    return gone.groupBy("row_key").agg(F.collect_set("number").alias("gone_lines"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The same documents without the lines that go, and ``gone_lines``, their numbers, from 0."""
    rows = documents.drop("gone_lines")
    gone = written(repeated_lines(rows))
    joined = rows.withColumn("row_key", row_key()).join(gone, "row_key", "left").select(*rows.columns, F.sort_array("gone_lines").alias("gone_lines"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, gone_lines in zip(batch.column("text"), batch.column("gone_lines"), strict=True):
                numbers, own = set(gone_lines.as_py() or ()), text.as_py()
                texts.append("\n".join(x for k, x in enumerate(own.split("\n")) if k not in numbers) if numbers else own)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names], batch.schema.names)

    return joined.mapInArrow(cut, T.StructType([*rows.schema.fields, T.StructField("gone_lines", T.ArrayType(T.IntegerType()))]))
