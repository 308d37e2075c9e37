"""Spelling variants: words that differ by one letter, found through permuterm rotations.

A word with a terminator can be turned round so that any of its letters comes last. Two words in
which only that letter differs then share everything before it; a word that lacks the letter
altogether is the shared part itself. So every word contributes, for each letter, its rotation
without that letter, and each of its full rotations; after sorting by rotation, near words stand
together in groups that hold one word for each letter of the alphabet at most. A letter missing
from a double letter could be either of the two; only the last one counts, so that two words never
meet twice.

Each word's form is its most frequent near word if that is at least twice as frequent. Counts thus
double along a chain of forms, so a chain is short, and its end, the root, is found by joining the
words with themselves a few times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conversio.session import materialize

#: Runs of letters: basic Latin and the Latin-1 supplement from U+00C0 on.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERMINATOR = "$"
MIN_LETTERS, MIN_COUNT = 5, 3
#: One in so many occurrences loses a letter, chosen by a checksum, as typing errors would.
SLIP_EVERY = 97

_WHOLE, _LAST, _INNER = 0, 1, 2


def with_slips(doc_id: Column, word: Column, every: int = SLIP_EVERY) -> Column:
    """The word, or the word without one letter where the checksum of id and word says so."""
    mark = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word).cast("binary"))
    at = F.pmod(mark, F.length(word)).cast("int")
    cut = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(F.pmod(mark, F.lit(every)) == 0, cut).otherwise(word)


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, slip_every: int = SLIP_EVERY) -> DataFrame:
    """Frequent words of whole texts, A-Z in lower case: ``word``, ``n``."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    words = documents.select("doc_id", F.explode(runs).alias("run")).select(with_slips(F.col("doc_id"), F.col("run"), slip_every).alias("word"))
    words = words.filter(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """(rotation, kind) for each full rotation and for each letter left out."""

    def turned(begin: Column, end: Column) -> Column:
        return F.concat(F.substring(word, begin + 1, F.length(word)), F.lit(TERMINATOR), F.substring(word, F.lit(1), end))

    whole = F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.struct(turned(i, i).alias("rotation"), F.lit(_WHOLE).alias("kind")))

    def without(i: Column) -> Column:
        doubled = F.substring(word, i + 1, F.lit(1)) == F.substring(word, i + 2, F.lit(1))
        return F.struct(turned(i + 1, i).alias("rotation"), F.when(doubled, _INNER).otherwise(_LAST).alias("kind"))

    return F.concat(whole, F.transform(F.sequence(F.lit(0), F.length(word) - 1), without))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (its most frequent near word as a struct of -n and word).

    Words without a near word are left out. Groups are scanned as a whole, but they are as small as
    the alphabet whatever the number of words, and give one row for each member, not for each pair.
    """
    entry = F.struct((-F.col("n")).alias("less"), "word", "kind").alias("entry")
    groups = (
        words.select("word", "n", F.inline(_rotations(F.col("word"))))
        .groupBy("rotation")
        .agg(F.collect_list(entry).alias("members"))
        .filter((F.size("members") > 1) & F.exists("members", lambda m: m["kind"] != _WHOLE))
    )

    def others(own: Column) -> Column:
        # A whole word meets the words with a letter more, each of them at one place only.
        return F.filter("members", lambda m: (m["word"] != own["word"]) & (m["kind"] + own["kind"] != _WHOLE + _INNER) | ((m["kind"] == _LAST) & (own["kind"] == _LAST) & (m["word"] != own["word"])))

    found = F.transform("members", lambda own: F.struct(own["word"].alias("word"), others(own).alias("near")))
    return (
        groups.select(F.inline(found))
        .filter(F.size("near") > 0)
        .select("word", F.size("near").alias("k"), F.array_min("near").alias("best"))
        .groupBy("word")
        .agg(F.sum("k").alias("n_near"), F.min(F.struct("best.less", "best.word")).alias("best"))
    )


def group_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, slip_every: int = SLIP_EVERY) -> DataFrame:
    """Every frequent word with its form and root: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    NULL texts have no words. An occurrence in a document without an id never loses a letter.
    Repeated rows and ids count as often as they occur. Of equally frequent near words the first in
    code-point order is the form; a word without a form is its own root.
    """
    words = materialize(count_words(documents.select("doc_id", "text"), min_letters, min_count, slip_every))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    joined = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(frequent, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    joined = materialize(joined.withColumn("root", F.coalesce("form", "word")))
    steps = joined.filter("form IS NOT NULL").select(F.col("word").alias("from"), F.col("form").alias("to"))
    roots = joined.select("word", "root")
    # Each pass doubles the length of the chains that are followed.
    while not steps.isEmpty():
        longer = materialize(roots.join(steps, F.col("root") == F.col("from"), "left").select("word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved")))
        roots = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            break
        steps = longer.filter("word != root").select(F.col("word").alias("from"), F.col("root").alias("to"))
    return joined.drop("root").join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
