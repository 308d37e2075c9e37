"""Quality rules for documents: counts over the whole text, then line labels from a linear-chain CRF.

A document first has to pass two plain rules (enough words, few repeated word windows). Then every
line with a word is labelled content or boilerplate by Viterbi decoding of a conditional random
field over the document's lines, and the document stays if at least half of its words stand in
content lines. The field is fitted on a bounded sample of documents with a quality label. Lines of good
documents count as content. A bad document holds both kinds: lines that look like those of good
documents count as content too, as long as boilerplate keeps more than half of its words.

Without labelled documents of both kinds there is no field, and the plain rules decide alone. A
NULL or blank text has no words and is rejected. Repeated rows and repeated ids are judged row by
row. Columns that are not named here pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conversio.llm import arrays

#: Documents in the training sample at most.
TRAINING_DOCUMENTS = 3000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
WINDOW_WORDS = 8
FEATURES = 13
#: Symbols, or words equal to the one before, for each word of a line that has many of them.
OFTEN = 0.2
#: The feature that tells how many words a line has.
LINE_LENGTH = 5
#: Longer chains of lines are cut into chains of this length for fitting, never for decoding.
FIT_CHAIN_LINES = 32

_SYMBOL = arrays.byte_table(b"#*$%&|<>")
_UPPER = arrays.byte_table(bytes(range(65, 91)))
_DIGIT = arrays.byte_table(bytes(range(48, 58)))
_MARK = arrays.byte_table(b"!?=_~^+/\\{}[]@")
#: White space, and the bytes that continue a character.
_HIDDEN = arrays.byte_table((*arrays.SPACES, *range(0x80, 0xC0)))


class ChainModel(NamedTuple):
    """Weights of the field: features by label, label by next label; label 1 is content."""

    emit: np.ndarray
    step: np.ndarray


class Counts(NamedTuple):
    """Counts by row, and the features of the lines that hold a word."""

    by_row: dict[str, np.ndarray]
    line_row: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def count_texts(data: np.ndarray, bounds: np.ndarray) -> Counts:
    """Word, symbol, line and repetition counts of each row, and features of its lines."""
    n = len(bounds) - 1
    words = arrays.words(data, bounds)
    hasher = arrays.SegmentHasher(data)
    word_hash = hasher(words.start, words.end)
    window, first = arrays.windows(word_hash, words.row, WINDOW_WORDS)
    window = window ^ arrays.mix(words.row[first].astype(np.uint64))
    repeated = np.zeros(len(words.row) + 1, dtype=np.int64)
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
        hits = first[twice[at] == window]
        np.add.at(repeated, hits, 1)
        np.add.at(repeated, hits + WINDOW_WORDS, -1)
    in_repeat = np.flatnonzero(np.cumsum(repeated[:-1]))
    echo = np.flatnonzero((word_hash[1:] == word_hash[:-1]) & (words.row[1:] == words.row[:-1])) + 1

    lines = arrays.lines(data, bounds)
    word_at = np.searchsorted(words.start, lines.start)
    line_words = np.searchsorted(words.start, lines.end) - word_at
    full = np.flatnonzero(line_words)
    start, end, row, line_words = lines.start[full], lines.end[full], lines.row[full], line_words[full]
    text = hasher(start, end) ^ arrays.mix(row.astype(np.uint64))
    copy = np.ones(len(full), dtype=bool)
    copy[np.unique(text, return_index=True)[1]] = False

    hidden = np.flatnonzero(_HIDDEN[data])
    symbol = np.flatnonzero(_SYMBOL[data])
    word_from = np.searchsorted(words.row, np.arange(n + 1))
    by_row = {
        "n_words": words.per_row,
        "word_chars": np.diff(bounds) - arrays.count_between(hidden, bounds[:-1], bounds[1:]),
        "n_symbols": arrays.count_between(symbol, bounds[:-1], bounds[1:]),
        "n_dup_lines": np.bincount(row[copy], minlength=n),
        "n_repeat_words": arrays.count_between(in_repeat, word_from[:-1], word_from[1:]),
    }
    chars = end - start - arrays.count_between(hidden, start, end)

    def count(table: np.ndarray) -> np.ndarray:
        return arrays.count_between(np.flatnonzero(table[data]), start, end)

    first_word = word_at[full]
    symbols = arrays.count_between(symbol, start, end) / line_words
    echoes = arrays.count_between(echo, first_word, first_word + line_words) / line_words
    features = np.column_stack([
        np.ones(len(full)),
        count(_UPPER) / np.maximum(chars, 1),
        np.minimum(symbols, 3),
        count(_DIGIT) / np.maximum(chars, 1),
        np.minimum(count(_MARK) / line_words, 3),
        np.log1p(line_words) / 4,
        np.minimum(chars / line_words, 30) / 10,
        copy,
        arrays.count_between(in_repeat, first_word, first_word + line_words) / line_words,
        echoes,
        line_words < 3,
        symbols > OFTEN,
        echoes > OFTEN,
    ])
    return Counts(by_row, row, line_words, features)


class _Chains:
    """Chains of successive positions, walked in step: position t of every chain at once."""

    def __init__(self, chain: np.ndarray):
        first = np.flatnonzero(np.diff(chain, prepend=-1))
        length = np.diff(np.append(first, len(chain)))
        order = np.argsort(-length, kind="stable")
        self.first, self.length = first[order], length[order]
        longest = int(self.length[0]) if len(length) else 0
        self.live = np.searchsorted(-self.length, -np.arange(longest), side="left")

    def positions(self, t: int) -> np.ndarray:
        return self.first[: self.live[t]] + t

    def __len__(self) -> int:
        return len(self.live)


def decode_lines(model: ChainModel, features: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """The likeliest label of every line (Viterbi); ``chain`` tells which document a line is in."""
    score = features @ model.emit
    back = np.zeros(score.shape, dtype=np.int8)
    chains = _Chains(chain)
    for t in range(1, len(chains)):
        at = chains.positions(t)
        by_previous = score[at - 1][:, :, None] + model.step
        back[at] = by_previous.argmax(axis=1)
        score[at] += by_previous.max(axis=1)
    label = score.argmax(axis=1)
    for t in range(len(chains) - 2, -1, -1):
        at = chains.positions(t + 1)
        label[at - 1] = back[at, label[at]]
    return label


def fit_chain(features: np.ndarray, chain: np.ndarray, label: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> ChainModel:
    """Fit the field by maximum likelihood (forward-backward sums, Adam steps)."""
    chains, n = _Chains(chain), len(label)
    truth = np.eye(2)[label]
    follows = np.flatnonzero(chain[1:] == chain[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[follows], label[follows + 1]), 1)
    weights = np.zeros(features.shape[1] * 2 + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, steps + 1):
        emit, step = weights[:-4].reshape(-1, 2), weights[-4:].reshape(2, 2)
        local = features @ emit
        ahead, behind = local.copy(), np.zeros_like(local)
        for t in range(1, len(chains)):
            at = chains.positions(t)
            ahead[at] += np.logaddexp(ahead[at - 1, 0][:, None] + step[0], ahead[at - 1, 1][:, None] + step[1])
        for t in range(len(chains) - 1, 0, -1):
            at = chains.positions(t)
            after = local[at] + behind[at]
            behind[at - 1] = np.logaddexp(after[:, :1] + step[:, 0], after[:, 1:] + step[:, 1])
        joint = ahead + behind
        total = np.logaddexp(joint[:, 0], joint[:, 1])
        expected = np.exp(joint - total[:, None])
        pairs = np.exp(ahead[follows][:, :, None] + step + (local + behind)[follows + 1][:, None, :] - total[follows][:, None, None]).sum(axis=0)
        slope = np.concatenate([(features.T @ (truth - expected)).ravel(), (seen - pairs).ravel()]) / n - penalty * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return ChainModel(weights[:-4].reshape(-1, 2), weights[-4:].reshape(2, 2))


def label_lines(features: np.ndarray, document: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Labels for the lines of judged documents; ``good`` is the judgement of each line's document.

    A model of single lines, without their neighbours, tells which lines of a bad document look good.
    """
    alone = fit_chain(features, np.arange(len(good)), good)
    odds = features @ (alone.emit[:, 1] - alone.emit[:, 0])
    words = np.expm1(4 * features[:, LINE_LENGTH])
    order = np.lexsort((-odds, document))
    ahead = np.cumsum(words[order])
    first = np.searchsorted(document[order], document[order])
    share = np.empty(len(good))
    share[order] = (ahead - (ahead - words[order])[first]) / np.bincount(document, weights=words)[document[order]]
    return np.where((good == 1) | (odds > 0) & (share < MIN_CONTENT_SHARE), 1, 0)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        quality = batch.column("quality").to_numpy(zero_copy_only=False)
        for first, data, bounds in arrays.pieces(batch.column("text")):
            counts = count_texts(data, bounds)
            cut = np.flatnonzero(np.diff(counts.line_row, prepend=-1))
            flat = pa.array(counts.features.astype(np.float64).ravel())
            offsets = np.append(cut, len(counts.line_row)).astype(np.int32) * FEATURES
            yield pa.RecordBatch.from_arrays(
                [pa.array(quality[first + counts.line_row[cut]], pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), flat)], ["quality", "features"]
            )


def fit_line_model(documents: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> ChainModel | None:
    """Fit the line field on at most ``sample`` labelled documents, the same ones on every run.

    Returns None if the sample lacks good or bad documents. Only the features of the sampled
    documents' lines come to the driver.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.md5(F.col("doc_id").cast("string")), "doc_id")
        .limit(sample)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", "text")
        .mapInArrow(_sample_features, "quality int, features array<double>")
        .collect()
    )
    if {r.quality for r in rows} != {0, 1}:
        return None
    rows.sort(key=lambda r: (r.quality, len(r.features), r.features[:FEATURES]))
    size = [len(r.features) // FEATURES for r in rows]
    features = np.concatenate([r.features for r in rows]).reshape(-1, FEATURES)
    # Chains restart with each document and after every FIT_CHAIN_LINES lines of a long one.
    chain = np.concatenate([np.arange(n) // FIT_CHAIN_LINES for n in size]) + np.repeat(np.cumsum(size), size)
    by_line = label_lines(features, np.repeat(np.arange(len(size)), size), np.repeat([r.quality for r in rows], size))
    return fit_chain(features, chain, by_line)


COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_documents(documents: DataFrame, model: ChainModel | None) -> DataFrame:
    """Add the counts, ``base_failed``, ``content_share`` and ``kept`` to every document."""
    added = [*((c, T.LongType()) for c in COUNT_COLUMNS), ("base_failed", T.BooleanType()), ("content_share", T.DoubleType()), ("kept", T.BooleanType())]
    names = {name for name, _ in added}
    passed = documents.drop(*names)
    schema = T.StructType([*passed.schema.fields, *(T.StructField(name, kind) for name, kind in added)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in arrays.pieces(batch.column("text")):
                counts = count_texts(data, bounds)
                n, found = len(bounds) - 1, counts.by_row
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
                content = np.ones(len(counts.line_row)) if model is None else decode_lines(model, counts.features, counts.line_row)
                good = np.bincount(counts.line_row, weights=content * counts.line_words, minlength=n)
                share = good / np.maximum(found["n_words"], 1)
                columns = [pa.array(found[c].astype(np.int64)) for c in COUNT_COLUMNS]
                columns += [pa.array(failed), pa.array(share), pa.array(~failed & (share >= MIN_CONTENT_SHARE))]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, n).columns, *columns], [*batch.schema.names, *(name for name, _ in added)])

    return passed.mapInArrow(judge, schema)
