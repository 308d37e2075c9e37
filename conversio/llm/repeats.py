"""Removal of long byte strings that occur more than once anywhere in a corpus.

Every 200-byte string holds an anchor: the 16 bytes in it with the lowest hash. Equal strings have
equal anchors, so only surroundings of anchors that occur twice are looked at. The surroundings of
one anchor are lined up at it, and their Burrows-Wheeler columns are merged by interleave refinement:
the order of the suffixes that begin at one column, dealt out stably by the bytes of the column
before it, is the order of the suffixes that begin there. Common prefix lengths follow from those of
the last step, so no suffix is ever sorted anew, and runs of prefixes of 200 bytes or more are the
repeated strings. Equal surroundings are merged into one before their bytes are read.

Strings are judged on the input; every byte that a repeated string covers goes. Texts are UTF-8 bytes
and matches never cross texts. NULL and short texts lose nothing; a text that occurs twice loses all
if it is long enough. Repeated ids are told apart by their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conversio.llm import arrays
from conversio.llm.groups import block_pairs, content_key, written

REPEAT_BYTES = 200
ANCHOR_BYTES = 16
#: Columns before an anchor that a repeated string with this anchor can reach, and all columns.
BEFORE = REPEAT_BYTES - ANCHOR_BYTES
WIDTH = BEFORE + REPEAT_BYTES
#: Surroundings of one anchor that one task merges at most; more are merged part by part.
MERGE_ROWS = 4096
GROUP = ["anchor", "block", "other"]


def anchor_places(data: np.ndarray) -> np.ndarray:
    """Places of the lowest-hashed 16 bytes of every 200 successive bytes, each once, in order."""
    n = len(data)
    if n < REPEAT_BYTES:
        return np.zeros(0, dtype=np.int64)
    word = np.empty(n - 7, dtype=np.uint64)
    for k in range(8):
        word[k::8] = data[k : k + (n - k) // 8 * 8].view(np.uint64)
    low = word[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ word[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    low = (low ^ (low >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = np.uint64(max(n.bit_length(), 1))
    # Equal hashes are told apart by place, so the first one in a string wins, wherever the string is.
    low = (low >> bits << bits) | np.arange(len(low), dtype=np.uint64)
    span, wanted = 1, BEFORE + 1
    while span * 2 <= wanted:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if rest := wanted - span:
        low = np.minimum(low[:-rest], low[rest:])
    place = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return place[np.flatnonzero(np.diff(place, prepend=-1))]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in arrays.pieces(batch.column("text")):
            at = anchor_places(data)
            row = np.searchsorted(bounds, at, side="right") - 1
            inside = (at + ANCHOR_BYTES <= bounds[row + 1]) & (np.diff(bounds)[row] >= REPEAT_BYTES)
            at, row = at[inside], row[inside]
            left, right = np.maximum(at - BEFORE, bounds[row]), np.minimum(at + REPEAT_BYTES, bounds[row + 1])
            hasher = arrays.SegmentHasher(data)
            around = hasher(left, right) ^ arrays.mix((at - left).astype(np.uint64))
            n = len(bounds) - 1
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]).astype(np.int32)
            lists = [hasher(at, at + ANCHOR_BYTES).view(np.int64), around.view(np.int64), (at - bounds[row]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(first, n), *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in lists)],
                ["key", "anchor", "around", "at"],
            )


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted anchor, with the columns that lie inside the text, and the anchor's number of surroundings."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted"), strict=True):
            data, found = text.as_py().encode(), wanted.as_py()
            cut = [(max(w["at"] - BEFORE, 0), min(w["at"] + REPEAT_BYTES, len(data)), w) for w in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([w["anchor"] for *_, w in cut], pa.int64()),
                    pa.array([w["around"] for *_, w in cut], pa.int64()),
                    pa.array([a - w["at"] + BEFORE for a, _, w in cut], pa.int32()),
                    pa.array([data[a:z] for a, z, _ in cut], pa.binary()),
                    pa.array([w["kinds"] for *_, w in cut], pa.int64()),
                ],
                ["anchor", "around", "first", "bytes", "kinds"],
            )


def merge_columns(text: np.ndarray, group: np.ndarray, length: int = REPEAT_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each row shares ``length`` bytes with another row of its group.

    ``text`` has a row for each string, lined up by column, and -1 where a string has no byte;
    ``group`` is in order. Rows without a shared string get a last column of -1.
    """
    n, width = text.shape
    first, last = np.full(n, width), np.full(n, -1)
    order = np.arange(n)
    common = np.zeros(n, dtype=np.int32)
    columns = np.ascontiguousarray(text.T)
    for column in range(width - 1, -1, -1):
        symbol = columns[column][order]
        key = group[order] * 512 + symbol + 1
        deal = np.argsort(key, kind="stable")
        order, key, missing = order[deal], key[deal], symbol[deal] < 0
        # The prefix that neighbours share: this byte, and the least of what lay between them before.
        ends = np.empty(2 * (n - 1), dtype=np.int64)
        ends[::2], ends[1::2] = deal[:-1] + 1, deal[1:] + 1
        least = np.minimum.reduceat(np.append(common, 0), np.minimum(ends, n))[::2] if n > 1 else np.zeros(0, np.int32)
        common = np.zeros(n, dtype=np.int32)
        common[1:] = np.where((key[1:] == key[:-1]) & ~missing[1:], least + 1, 0)
        same = np.flatnonzero(common >= length)
        for shared in (order[same], order[same - 1]):
            first[shared] = column
            last[shared] = np.maximum(last[shared], column)
    return first, last


def _merge_batch(rows: pd.DataFrame) -> pd.DataFrame:
    text = np.full((len(rows), WIDTH), -1, dtype=np.int16)
    for k, (first, raw) in enumerate(zip(rows["first"], rows["bytes"], strict=True)):
        text[k, first : first + len(raw)] = np.frombuffer(raw, dtype=np.uint8)
    keys = rows[GROUP].to_numpy()
    group = np.cumsum(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    first, last = merge_columns(text, group)
    found = last >= 0
    own = rows[found]
    return pd.DataFrame({"anchor": own["anchor"], "around": own["around"], "low": first[found] - BEFORE, "high": last[found] + REPEAT_BYTES - BEFORE})


def _merge_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge whole groups, many small ones at a time; the rows come in order of their groups."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= 2 * MERGE_ROWS:
            rows = pd.concat(held, ignore_index=True)
            keys = rows[GROUP].to_numpy()
            whole = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
            if whole:
                yield _merge_batch(rows[:whole])
            held = [rows[whole:]]
            size = len(held[0])
    if size:
        yield _merge_batch(pd.concat(held, ignore_index=True))


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """The byte ranges of each text (by its ``key``) that repeated strings cover; ranges may overlap."""
    keyed = documents.select("text", content_key().alias("key"))
    found = written(keyed.mapInArrow(_find_anchors, "key binary, anchor array<long>, around array<long>, at array<int>"))
    twice = found.select(F.explode("anchor").alias("anchor")).groupBy("anchor").count().filter("count > 1").select("anchor")
    places = written(found.select("key", F.inline(F.arrays_zip("anchor", "around", "at"))).join(twice, "anchor"))
    kinds = written(places.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one")))
    mixed = written(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"))
    wanted = (
        kinds.join(mixed, "anchor")
        .select("one.key", F.struct("anchor", "around", "one.at", "kinds").alias("place"))
        .groupBy("key")
        .agg(F.collect_list("place").alias("wanted"))
    )
    cut = (
        keyed.dropDuplicates(["key"])
        .join(wanted, "key")
        .select("text", "wanted")
        .mapInArrow(_cut_surroundings, "anchor long, around long, first int, bytes binary, kinds long")
    )
    parts = F.ceil(F.col("kinds") / MERGE_ROWS)
    merged = (
        cut.select("anchor", "around", "first", "bytes", F.inline(block_pairs(parts, F.col("around"))))
        .select("anchor", F.col("low").alias("block"), F.col("high").alias("other"), "around", "first", "bytes")
        .repartition(*GROUP)
        .sortWithinPartitions(*GROUP)
        .mapInPandas(_merge_surroundings, "anchor long, around long, low int, high int")
    )
    copied = kinds.filter("n > 1").select("anchor", "around", F.lit(-BEFORE).alias("low"), F.lit(REPEAT_BYTES).alias("high"))
    covered = written(merged.union(copied).groupBy("anchor", "around").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    return written(
        places.dropDuplicates(["key", "at"])
        .join(covered, ["anchor", "around"])
        .groupBy("key")
        .agg(F.collect_list(F.struct((F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))).alias("ranges"))
    )


def cut_ranges(data: bytes, ranges: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of the bytes, the number of bytes that went, and of the runs they made."""
    if not ranges:
        return data, 0, 0
    kept, removed, runs, done = [], 0, 0, 0
    end = -1
    for low, high in sorted((max(r["low"], 0), min(r["high"], len(data))) for r in ranges):
        if low > end:
            kept.append(data[done:low])
            runs += 1
        if high > end:
            removed += high - max(low, end)
            end = done = high
    return b"".join([*kept, data[done:]]), removed, runs


def _with_ranges(documents: DataFrame) -> DataFrame:
    ranges = repeated_ranges(documents)
    rows = documents.withColumn("repeat_key", content_key())
    return rows.join(ranges.select(F.col("key").alias("repeat_key"), "ranges"), "repeat_key", "left").drop("repeat_key")


def repeat_digests(documents: DataFrame) -> DataFrame:
    """What removal leaves of every document: sizes, runs and the SHA-256 of the remaining bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x.as_py() or "").encode() for x in batch.column("text")]
            left = [cut_ranges(t, r.as_py()) for t, r in zip(texts, batch.column("ranges"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([removed for _, removed, _ in left], pa.int64()),
                    pa.array([runs for *_, runs in left], pa.int64()),
                    pa.array([hashlib.sha256(kept).hexdigest() for kept, *_ in left]),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _with_ranges(documents.select("doc_id", "text")).mapInArrow(digest, schema)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The same documents with repeated strings cut out of ``text``; a cut character goes whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                found = ranges.as_py()
                texts.append(cut_ranges(text.as_py().encode(), found)[0].decode("utf-8", "ignore") if found else text.as_py())
            names = [n for n in batch.schema.names if n != "ranges"]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)

    rows = documents.drop("ranges")
    return _with_ranges(rows).select(*rows.columns, "ranges").mapInArrow(cut, T.StructType(rows.schema.fields))
