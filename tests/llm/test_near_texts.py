"""Deduplication operators against brute-force versions, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from conversio.llm import edits, jaccard, lines, repeats, vectors
from conversio.llm.groups import spread_labels

WORDS = [f"w{k}" for k in range(400)]


def _texts():
    draw = random.Random(7)
    base = [" ".join(draw.choices(WORDS, k=n)) for n in (60, 80, 120, 3, 5, 900)]
    near = []
    for text in base[:3]:
        for _ in range(4):
            own = text.split()
            own[draw.randrange(len(own))] = "changed"
            near.append(" ".join(own))
    return [*base, *near, base[0], base[0], None, "", "  \n ", "é" * 500, "x" * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    texts = _texts()
    rows = [(k if k % 9 else None, t, "clash") for k, t in enumerate(texts, 1)] + [(4, texts[3], "clash"), (5, "another text under a used id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3).cache()


def _grams(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_join_finds_the_links_of_a_brute_force_join(documents):
    sets = [_grams(r.text) for r in documents.collect()]
    want = sorted(sum(k != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for k, a in enumerate(sets))
    found = jaccard.near_copies(documents.drop("key")).collect()
    assert sorted(r.n_links for r in found) == want
    kept = jaccard.drop_near_copies(documents)
    assert kept.columns == documents.columns
    near = np.array([[bool(a) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    roots = {int(root) for root, a in zip(spread_labels(near), sets, strict=True) if a}
    assert kept.filter("text rlike '[^ \\n]'").count() == len(roots)


def test_shared_counts_with_frequent_and_rare_sequences():
    draw = np.random.default_rng(3)
    has = draw.random((40, 90)) < np.linspace(0.02, 1, 90)
    text, gram = np.nonzero(has)
    got = jaccard.shared_counts(gram.astype(np.uint64), text, 40)
    want = has.astype(int) @ has.T.astype(int)
    np.fill_diagonal(got, 0)
    np.fill_diagonal(want, 0)
    assert (got == want).all()


def _without_repeats(texts, size=200):
    seen = {}
    for t in texts:
        for k in range(len(t) - size + 1):
            seen[t[k : k + size]] = seen.get(t[k : k + size], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = True
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


def test_repeated_strings_are_those_of_a_brute_force_count(spark):
    draw = random.Random(5)
    text = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    shared, other = text(260), text(205)
    texts = [text(50) + shared + text(90), shared, text(300) + shared[:199] + text(300), other[:150] + text(80) + other, other[1:] + text(3), text(400), None, "", "ab" * 300, shared + text(20) + shared]
    rows = spark.createDataFrame([(k % 4, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = repeats.repeat_digests(rows).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in found) == sorted(_without_repeats([(t or "").encode() for t in texts]))
    assert repeats.remove_repeats(rows).filter("text is null").count() == 1


def test_lines_keep_one_occurrence_of_each_group(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank while seven small birds watch from a tree"
    rows = [(2, f"{line}\nshort one\nsomething else entirely that only this document says"), (1, f"first words that nobody else has written here\n{line.upper()}!"), (3, f"short one\n{line}."), (None, None), (4, "")]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].gone_lines is None and found[2].gone_lines == [0] and found[3].gone_lines == [1]
    assert found[3].text == "short one" and found[None].text is None and found[4].text == ""


def test_lines_that_meet_no_other_are_left_out_early(spark, monkeypatch):
    like, kept = lines.like_lines, []
    monkeypatch.setattr(lines, "like_lines", lambda *tables: kept.append(tables[-1].count()) or like(*tables))
    lone = [" ".join(f"w{chr(97 + k)}{chr(97 + j)}x" for j in range(9)) for k in range(20)]
    twice = "one line that is found in two of the texts"
    rows = [(k, f"{line}\n{twice}" if k < 2 else line) for k, line in enumerate(lone)]
    found = {r.doc_id: r.gone_lines for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == [1] and found[1] == [1] and not any(gone for k, gone in found.items() if k != 1)


def test_words_of_texts_do_not_depend_on_how_many_are_hashed_together(monkeypatch):
    texts = edits.Texts(["some words of a text", "", "x" * 50, "words", "a b c d e f", ""])
    bits, count = texts.word_bits()
    monkeypatch.setattr(edits, "HASHED_CHARACTERS", 8)
    again, counted = texts.word_bits()
    assert (bits == again).all() and count.tolist() == counted.tolist() == [5, 0, 1, 1, 6, 0]


def test_nearly_all_lines_with_a_changed_word_or_typo_are_found(spark):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 10))) for _ in range(5000)]
    texts = []
    for k in range(600):
        own = draw.choices(words, k=draw.choice([8, 12, 20, 50, 120]))
        texts.append(" ".join(own))
        at = draw.randrange(len(own))
        own[at] = draw.choice(words) if k % 2 else own[at][:-1] + "z"
        texts.append(" ".join(own))
    like = {k for k in range(600) if lines.alike(texts[2 * k], texts[2 * k + 1])}
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("text = ''").collect()
    assert all(r.doc_id % 2 and r.doc_id // 2 in like for r in found)
    assert len(like) > 550 and len(found) >= 0.9 * len(like)


def test_short_lines_are_compared_by_their_form(spark):
    chinese = "所有用户都必须先阅读并同意这些条款"
    rows = [(1, f"Share this article\n{chinese}\nMenu"), (2, f"{chinese}\nMenu\nshare this ARTICLE!\nShare that article")]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Menu\nShare that article"}


def test_stages_drop_documents_that_they_empty(spark):
    line = "a line with quite enough words to be compared with others"
    rows = [(1, line), (2, line), (3, f"{line}\n"), (4, f"{line}\nkept"), (5, ""), (6, None)]
    left = corpus_pipeline.drop_like_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in left.collect()} == {1: line, 4: "kept", 5: "", 6: None}
    long = "".join(random.Random(9).choices("abcdefgh ", k=300))
    rows = [(1, long), (2, long), (3, f"{long} tail"), (4, " ")]
    left = corpus_pipeline.cut_repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text.strip() for r in left.collect()} == {3: "tail", 4: ""}


def test_edit_distance_is_the_levenshtein_distance():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ("".join(draw.choices("abc", k=draw.randrange(9))) for _ in range(2))
        row = list(range(len(b) + 1))
        for k, x in enumerate(a, 1):
            last, row[0] = row[:], k
            for j, y in enumerate(b, 1):
                row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
        assert lines.edit_distance(a, b) == row[-1]


def test_lines_with_changed_words_are_seen_without_their_distance(monkeypatch):
    text = " ".join(f"word{k}" for k in range(200))
    monkeypatch.delattr(lines, "edit_distance")
    assert lines.alike(text, text.replace("word7 ", "other ").replace("word150", "another"))
    assert lines.alike(text, text.replace("word9 ", ""))


def test_lines_with_words_changed_added_and_removed_are_seen_without_their_distance(monkeypatch):
    text = " ".join(f"word{k}" for k in range(200))
    moved = text.replace("word7 ", "").replace("word90 ", "some more words here now word90 ").replace("word150", "another")
    monkeypatch.delattr(lines, "edit_distance")
    assert lines.alike(text, moved) and lines.alike(moved, text)


def test_exchanged_words_never_count_less_than_the_distance():
    draw = random.Random(5)

    def words(most):
        return ["".join(draw.choices("ab", k=draw.randrange(1, 4))) for _ in range(draw.randrange(1, most))]

    for _ in range(2000):
        own = words(12)
        other = own[: draw.randrange(12)] + words(4) + own[draw.randrange(12) :]
        least = lines.edit_distance(" ".join(own), " ".join(other)) - 1
        assert not lines._agree_again(own, other, least) and not lines._aligned(own, other, least)


def test_majority_bits_of_short_and_long_runs():
    draw = np.random.default_rng(6)
    for longest in (5, 700):
        size = draw.integers(1, longest, 40)
        hashes = draw.integers(0, 1 << 63, size.sum(), dtype=np.uint64)
        runs = np.split(hashes, np.cumsum(size)[:-1])
        want = [sum(1 << k for k in range(64) if 2 * sum(int(h) >> k & 1 for h in run) > len(run)) for run in runs]
        assert lines.majority_bits(hashes, np.cumsum(size) - size).tolist() == want


def test_groups_of_lines_are_linked_as_by_their_distances():
    draw = random.Random(3)
    for _ in range(40):
        base = ["".join(draw.choices("abcd ", k=40)) for _ in range(3)]
        texts = ["".join(draw.choice("abcd ") if draw.random() < 0.15 else c for c in draw.choice(base)) for _ in range(14)]
        near = np.array([[lines.edit_distance(a, b) <= (1 - lines.SIMILARITY) * max(len(a), len(b)) for b in texts] for a in texts])
        found = np.eye(len(texts), dtype=bool)
        for a, b in lines._verify_group(list(range(len(texts))), texts, np.zeros(len(texts)), False):
            found[a, b] = found[b, a] = True
        assert (spread_labels(found) == spread_labels(near)).all()


def test_vectors_link_only_within_a_label(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 8))
    near = np.concatenate([base, base[:15] + 0.01 * draw.normal(size=(15, 8)), base[:1] * 3])
    rows = [(k, x.tolist(), k % 2 if k < 40 else (k - 40) % 2 if k < 55 else 0) for k, x in enumerate(near)]
    rows += [(90, None, 0), (91, [0.0] * 8, 0), (92, [float("nan")] * 8, 0), (93, [None] * 8, 0), (94, base[0].tolist(), None)]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    label = np.array([r[2] for r in rows[: len(near)]])
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    assert [found[k].n_links for k in range(len(near))] == want.tolist()
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in range(90, 95))
    assert found[40].component_id == 0 and not found[40].kept


def test_graph_search_recall():
    draw = np.random.default_rng(4)
    unit = np.repeat(draw.normal(size=(150, 32)), 8, axis=0) + 0.02 * draw.normal(size=(1200, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert vectors.audit_recall(unit, np.arange(0, 1200, 7)) >= 0.95


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_copies(none).count() == 0
    assert repeats.repeat_digests(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_distances_of_many_pairs_are_those_of_single_pairs():
    draw = random.Random(8)
    texts = []
    for _ in range(400):
        text = "".join(draw.choices("abcdé ", k=draw.choice([5, 63, 64, 65, 130, 300])))
        share = draw.choice([0.05, 0.15, 0.25, 0.6])
        texts += [text, "".join(draw.choice(["", "x", "ab"]) if draw.random() < share else c for c in text) or "a"]
    pairs = [k for k in range(0, 800, 2) if min(len(texts[k]), len(texts[k + 1])) >= 0.8 * max(len(texts[k]), len(texts[k + 1]))]
    near = [lines.edit_distance(texts[k], texts[k + 1]) <= (1 - lines.SIMILARITY) * max(len(texts[k]), len(texts[k + 1])) for k in pairs]
    assert lines.alike_pairs(texts, edits.Texts(texts), np.array(pairs), np.array(pairs) + 1).tolist() == near
    assert 50 < sum(near) < len(near) - 50


def test_lines_that_share_only_frequent_words_are_not_compared_by_distance(monkeypatch):
    draw = random.Random(4)
    texts = [" ".join(["the", "of", "and", *("".join(draw.choices("abcdefgh", k=6)) for _ in range(17))]) for _ in range(300)]
    texts.append(texts[0].replace("the ", "that "))
    asked, compare = [], lines.alike_pairs
    monkeypatch.setattr(lines, "alike_pairs", lambda *args: asked.append(len(args[2])) or compare(*args))
    assert lines._verify_group(list(range(301)), texts, np.zeros(301), False) == [(0, 300)]
    assert sum(asked) < 10


def test_surroundings_know_how_many_share_their_anchor():
    wanted = [[{"anchor": 5, "around": 6, "at": 190, "kinds": 3}, {"anchor": 7, "around": 8, "at": 0, "kinds": 2}]]
    (cut,) = repeats._cut_surroundings(iter([pa.RecordBatch.from_pydict({"text": ["ab" * 200], "wanted": wanted})]))
    assert cut.column("kinds").to_pylist() == [3, 2] and cut.column("first").to_pylist() == [0, 184]
    assert [len(x) for x in cut.column("bytes").to_pylist()] == [384, 200]
