"""Packing whole documents: ids as the tokenizer library gives them, and nearly as few sequences as can be."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from conversio.llm import bins, jobs


def check_packing(rows, texts, window):
    """Every document's ids once and in order, no sequence too long and none with gaps."""
    library = Tokenizer.from_str(jobs.tokenizer_text("byte_bpe_50k.json"))
    want = Counter()
    for doc_id, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = (len(ids) - 1) % window + 1
        cuts = [0, *range(first, len(ids) + 1, window)]
        want.update((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= window for n in sequences.values())
    return len(sequences), -(-sum(sequences.values()) // window)


def test_documents_are_whole_and_sequences_full(spark):
    rnd = random.Random(2)
    texts = [(k % 300, " ".join(rnd.choices(["one", "Two", "drei", "quatre", "日本"], k=rnd.randint(1, 150)))) for k in range(400)]
    texts += [(900, None), (901, ""), (902, "  \n\n x"), (903, "a<|endoftext|>b"), (None, "no id"), (904, "word " * 3000), (905, "word " * 127)]
    table = spark.createDataFrame([(i, t, -1) for i, t in texts], "doc_id long, text string, row int").repartition(3)
    found = bins.pack_whole_documents(table, jobs.tokenizer_text("byte_bpe_50k.json"), window=128).collect()
    used, least = check_packing(found, texts, 128)
    assert used <= least * 1.01 + 1
    assert bins.pack_whole_documents(table.limit(0), jobs.tokenizer_text("byte_bpe_50k.json")).count() == 0


def test_blanks_beyond_the_pattern_of_the_fast_encoder():
    text, name = " " * 3_000_000 + "a", jobs.tokenizer_text("byte_bpe_50k.json")
    assert bins.encode_text(text, name).tolist() == Tokenizer.from_str(name).encode(text, add_special_tokens=False).ids


def fewest_bins(lengths, window):
    """The optimum, by trying all partitions (memoised over sets)."""
    n = len(lengths)
    best = [(0, 0)] + [(n + 1, 0)] * (2**n - 1)  # (full bins, tokens in the open bin)
    for mask in range(1, 2**n):
        for k in range(n):
            if mask >> k & 1:
                full, load = best[mask ^ (1 << k)]
                best[mask] = min(best[mask], (full, load + lengths[k]) if load + lengths[k] <= window else (full + 1, lengths[k]))
    return best[-1][0] + 1


@pytest.mark.parametrize("seed", range(8))
def test_small_packings_are_optimal(seed):
    rnd = random.Random(seed)
    lengths = [rnd.randint(15, 60) for _ in range(12)]
    packing = bins.evolve(lengths, [], 100, rnd)
    assert sorted(itertools.chain(*[held for _, held in packing])) == list(range(12))
    assert all(free == 100 - sum(lengths[k] for k in held) >= 0 for free, held in packing)
    assert len(packing) == fewest_bins(lengths, 100)


def test_crossover_injects_whole_full_bins_and_keeps_every_piece_once():
    rnd = random.Random(1)
    lengths = [rnd.randint(1, 90) for _ in range(200)]
    a, b = (bins.best_fit(lengths, rnd.sample(range(200), 200), [], 100) for _ in range(2))
    child = bins.cross(a, b, lengths, 100, rnd)
    assert sorted(k for _, held in child for k in held) == list(range(200))
    full = {tuple(held) for free, held in a if free == 0}
    assert len(full & {tuple(held) for _, held in child}) >= len(full) // 3
    assert len(child) <= len(b)
