"""Spelling variants against a plain search for words that differ by one letter."""

import random
import re
import zlib
from collections import Counter

from conversio.llm import spelling


def plain(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{doc_id}:{word}".encode())
            if doc_id is not None and mark % 97 == 0:
                word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
            counts[word] += len(word) >= 5
    n = {w: k for w, k in counts.items() if k >= 3}

    def near(a, b):
        if a == b or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    out = {}
    for w in n:
        others = sorted((-n[v], v) for v in n if near(v, w))
        form = others[0][1] if others and -others[0][0] >= 2 * n[w] else None
        out[w] = [form, n[w], len(others), n[form] if form else None]
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w].append(root)
    return {w: tuple(v) for w, v in out.items()}


def found(spark, rows):
    table = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n long").repartition(3)
    got = spelling.group_variants(table).collect()
    assert len({r.word for r in got}) == len(got)
    return {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in got}


def test_variants_equal_a_plain_search(spark):
    rnd = random.Random(4)
    # Made-up words with doubled letters and chains of misspellings.
    words = ["hello", "helllo", "helo", "hellllo", "Colour", "color", "colors", "colours", "straße", "strasse", "École", "école", "aaaaa", "aaaaaa", "aaaaaaa", "aaaab"]
    words += ["".join(rnd.choice("abc") for _ in range(rnd.randint(4, 7))) for _ in range(150)]
    rows = [(k, " ".join(rnd.choices(words, weights=[1 / (1 + i % 40) for i in range(len(words))], k=120))) for k in range(60)]
    rows += [(None, "colour hello hello"), (3, None), (4, ""), (5, "one,two;×÷"), (6, "x" * 4000), (7, "hello " * 500), (7, "hello " * 500)]
    want = plain(rows)
    assert sum(v[0] is not None for v in want.values()) > 20 and any(v[0] and v[0] != v[4] for v in want.values())
    assert found(spark, rows) == want


def test_one_long_chain_leads_to_its_root(spark):
    chain = ["aaaaa" + "bcdefgh"[:k] for k in range(8)]
    rows = [(k, (w + " ") * (3 * 2**k)) for k, w in enumerate(chain)]
    got = found(spark, rows)
    assert {got[w][4] for w in chain} == {chain[-1]}


def test_no_words(spark):
    assert found(spark, []) == {} and found(spark, [(1, None), (2, "a b c")]) == {}
