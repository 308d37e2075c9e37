"""Operators that judge, encode, pack or deal single documents, on made-up rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from conversio.llm import bpe, jobs, licences, packing, quality, sharding, urls

TEXTS = [
    "Plain words. And a second sentence!\nA new line, it's here",
    None, "", "   ", "a\n \nb", "x" * 5000, "one two three four five six seven eight " * 9,
    "日本語 é ½ <|endoftext|> tail", "same line of words\nsame line of words\n#tags | and % $ marks", "no end " * 900,
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k % 8, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, kept string").repartition(2).cache()


def test_encoding_equals_the_library_and_comes_back(documents):
    text = jobs.tokenizer_text("byte_bpe_50k.json")
    library, codec = Tokenizer.from_str(text), bpe.codec(text)
    found = bpe.encode_documents(documents, text).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids
        assert codec.decode(r.ids) == (r.text or "")


def test_words_are_merged_once_and_cut_as_the_library_does(monkeypatch):
    text = jobs.tokenizer_text("byte_bpe_50k.json")
    library, codec, merged = Tokenizer.from_str(text), bpe.BytePairCodec(text), []
    monkeypatch.setattr(codec, "merge", lambda words: merged.extend(words) or bpe.BytePairCodec.merge(codec, words))
    for known in ["some merged words", "some, merged. words\n", " words! merged"]:
        codec.encode([known])
    assert len(merged) == len(set(merged)) and merged.count(b" merged") == 1
    # Text made up for this test, from characters at which the split pattern changes its mind.
    parts = ["the", " ", "  ", "\n", "\n\n", "'s", "'", "é", "É", "×", "÷", "ß", "12", "½", ".", "…", "日本", "\t", "\x85", "\xa0", "\u2003", "\x1c", "\u0301", "<|endoftext|>"]
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(parts, size)) for size in range(1, 40) for _ in range(50)]
    for t, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(t, add_special_tokens=False).ids


def test_pieces_cover_every_document_once(documents):
    text = jobs.tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    pieces = packing.pack_documents(documents, text, window=256).toPandas()
    want = Counter()
    for t in TEXTS:
        want[len(library.encode(t or "", add_special_tokens=False).ids) + 1] += 1
    assert Counter(pieces[pieces.start == 0].doc_tokens) == want
    assert pieces.length.sum() == sum(n * k for n, k in want.items())
    lone = pieces[pieces.doc_tokens == 1]
    assert set(lone.ids_crc32) == {zlib.crc32(np.array([1], "<u4").tobytes())}
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist() and window.length.sum() <= 256


def test_word_tokens_equal_the_library():
    text = jobs.tokenizer_text("word_bpe_49k.json")
    library, tokens = Tokenizer.from_str(text), packing.word_tokens(text)
    characters = [c for c in map(chr, range(0x10000)) if not 0xD800 <= ord(c) < 0xE000]
    joined = [" ".join(f"a{c}B {c}{c}1" for c in characters if bool(packing._UNUSUAL.search(c)) is odd) for odd in (False, True)]
    for t in [*filter(None, TEXTS), *joined, "It's 'RE 'tis we'll--go... \x01 a\x01b", "<|startoftext|>", "x" * 40_000]:
        assert tokens.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids


def test_cuts_are_the_cheapest():
    at, penalty, window = [0, 3, 5, 9, 12, 14, 19, 22], [0, 4, 0, 2, 9, 1, 3, 0], 10
    best = {0: 0}
    for j in range(1, len(at)):
        best[j] = min(best[i] + window - at[j] + at[i] + penalty[j] for i in range(j) if at[j] - at[i] <= window)
    cuts = packing.choose_cuts(at, penalty, window)
    assert sum(window - at[b] + at[a] + penalty[b] for a, b in zip(cuts, cuts[1:])) == best[len(at) - 1]


def test_quality_counts(documents):
    found = quality.judge_documents(documents, None).collect()
    for r in found:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.kept == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_line_model_tells_held_out_documents_apart(spark):
    rows = [(k, "\n".join((f"good plain words {k + j} in an easy line" if k % 2 else f"MENU | HOME | {k + j} ## | $$ BUY | >>") for j in range(4)), k % 2) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_line_model(table.select("doc_id", "text"), table.filter("doc_id < 40").select("doc_id", "quality"))
    assert quality.judge_documents(table.filter("doc_id >= 40"), model).filter("kept != (quality = 1)").count() == 0
    assert quality.fit_line_model(table.select("doc_id", "text"), table.filter("quality = 1").select("doc_id", "quality")) is None


def test_lines_of_one_document_get_different_labels(spark):
    draw = np.random.default_rng(8)
    word = lambda: "".join(draw.choice(list("abcdefgh"), draw.integers(2, 9)))
    good = lambda: " ".join(word() for _ in range(draw.integers(8, 20))) + "."
    menu = lambda: " | ".join(word() for _ in range(draw.integers(8, 20)))
    rows = [(k, "\n".join([good() for _ in range(6)] if k % 2 else [good(), good(), *(menu() for _ in range(4))]), k % 2) for k in range(120)]
    rows += [(200, "\n".join([good(), good(), good(), menu()]), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = {r.doc_id: r for r in quality.judge_documents(table, quality.fit_line_model(table, table.select("doc_id", "quality"))).collect()}
    assert all(found[k].kept == bool(k % 2) and (found[k].content_share == 1 if k % 2 else 0 < found[k].content_share < 0.5) for k in range(120))
    assert found[200].kept and 0.4 < found[200].content_share < 1


def test_shards_are_even_and_slots_gapless(documents):
    found = sharding.place_documents(documents, shards=3, points=8).toPandas()
    assert len(found) == len(TEXTS)
    assert sorted(found.groupby("shard").size()) == [3, 3, 4]
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in found.groupby("shard"))
    assert sorted(found["size"]) == sorted(len((t or "").encode()) + 8 for t in TEXTS)


def test_ring_overflow_moves_clockwise():
    assert sharding.plan_ring([5, 0, 1], [0, 1, 2], 3) == [(0, 0, 2, 0, 0), (2, 0, 1, 2, 0), (0, 2, 4, 1, 0), (0, 4, 5, 2, 1)]


def test_a_further_shard_moves_few_documents_and_a_new_partitioning_none(spark):
    n = 30_000
    table = spark.range(n).selectExpr("id AS doc_id", "'text' AS text")
    placed = {shards: {r.doc_id: r.shard for r in sharding.place_documents(table, shards).collect()} for shards in (24, 25)}
    moved = sum(placed[25][k] != s for k, s in placed[24].items())
    assert n / 25 <= moved < 4 * n / 25
    again = sharding.place_documents(table.repartition(7, "text", "doc_id"), 24).collect()
    assert {r.doc_id: r.shard for r in again} == placed[24]


def test_documents_go_to_the_next_point_unless_its_shard_is_full(spark):
    rows = [(k, "x") for k in range(500)] + [(7, "again")] * 300 + [(None, None)] * 9000
    found = sharding.place_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 16).collect()
    assert Counter(r.shard for r in found) == {s: 1960 for s in range(5)}
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(1960)) for s in range(5))
    ring = sharding.ring_points(5, 16)
    places = {r.doc_id: r.place for r in spark.range(500).selectExpr("id AS doc_id", "shiftrightunsigned(xxhash64(id), 1) AS place").collect()}
    own = {k: next((s for at, s in ring if at >= place), ring[0][1]) for k, place in places.items()}
    few = sharding.place_documents(spark.createDataFrame([(k, "x") for k in range(500)], "doc_id long, text string"), 5, 16).collect()
    assert sum(r.shard == own[r.doc_id] for r in few) == sum(min(100, n) for n in Counter(own.values()).values())


def test_url_rules_and_patterns(spark):
    addresses = [f"http://site{k}.example.net/{('es', 'en')[k % 2]}/{k}" for k in range(40)] + ["https://WWW.Example.com/en/x?y=1", "http://example.com/en/", "http://badexample.com/fr/a#b", "no address", None, "x://h"]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string"), jobs.URL_RULES).collect()}
    assert (found[0].rule, found[0].verdict) == ("net/es/", "block") and (found[1].rule, found[1].verdict) == (None, "block")
    assert (found[40].host, found[40].path, found[40].rule, found[40].verdict) == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[41].rule == "example.com/en/" and found[42].rule == "com/"
    assert [(found[k].host, found[k].path, found[k].verdict) for k in (43, 44, 45)] == [("", "", "allow"), ("", "", "allow"), ("h", "", "allow")]


def test_patterns_decide_for_urls_without_a_rule(spark):
    rules = [urls.UrlRule("bad.test", "/", "block"), urls.UrlRule("good.test", "/", "allow")]
    ruled = [f"http://{host}.test/{word}/{k}" for host, word in (("bad", "casino"), ("good", "recipes")) for k in range(20)]
    # Most URLs with the word have no rule; they must not count against the pattern.
    others = [f"http://other{k}.example/casino/{k}" for k in range(60)] + ["http://other.example/recipes/a", "http://other.example/news/a"]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(ruled + others)), "page_id long, url string"), rules).collect()
    verdicts = {r.page_id: (r.rule, r.verdict) for r in found}
    assert {verdicts[k] for k in range(40, 100)} == {(None, "block")}
    assert verdicts[100] == verdicts[101] == (None, "allow")


def test_licences(spark):
    s = licences.SENTENCES
    assert all(any(cue in text.lower() for cue in licences.CUE_WORDS) for text in s.values())
    texts = [
        f"{s['mit-grant']}:\n\n{s['mit-notice']}.\n\n{s['mit-warranty']}.".replace("copy of", "copy\nof"),
        f"{s['bsd-grant']}:\n1. {s['bsd-source']}.\n2. {s['bsd-binary']}.\n{s['bsd-names']}.",
        "a line\nReleased under the MIT License.\nmore", f"{s['mit-notice']}. {s['mit-grant']}.", None, "",
        f"My tool\nReleased under the MIT License\nUsage notes\n\n{s['gpl3-work']}.".replace("GNU General", "GNU\nGeneral"),
    ]
    two, three = (". ".join(s[f"bsd-{k}"] for k in names) + "." for names in (("grant", "source", "binary"), ("grant", "source", "binary", "names")))
    texts += [f"{three}\n\n{two}", f"{two}\n\n{three}", f"{three}\n\n{three}", three.replace(s["bsd-binary"], f"{s['mit-name']}. {s['bsd-binary']}")]
    found = {r.doc_id: r.licences for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-3-Clause"], 2: ["MIT"], 3: [], 4: [], 5: [],
                     6: ["GPL-3.0-only", "MIT"], 7: ["BSD-2-Clause", "BSD-3-Clause"], 8: ["BSD-2-Clause", "BSD-3-Clause"],
                     9: ["BSD-3-Clause"], 10: ["MIT", "BSD-3-Clause"]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert os.environ["TOKENIZER_DIR"]
    assert packing.pack_documents(none, jobs.tokenizer_text("word_bpe_49k.json")).count() == 0
    assert sharding.place_documents(none).count() == 0
    assert quality.judge_documents(none, quality.fit_line_model(none, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), jobs.URL_RULES).count() == 0
