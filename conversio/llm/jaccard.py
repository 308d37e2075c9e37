"""N-gram Jaccard join: documents whose sets of five-word sequences are at least 0.8 alike.

Each text gets a MinHash signature that is cut into bands; the number of bands and of rows in a band
follow from the recall wanted at the threshold. Texts that share a band hang from the first of them,
which joins all candidates into groups without listing pairs. A group's texts then meet in one task,
or, if the group is large, pair of blocks by pair of blocks, and are compared on their full sets.
Only counts of links and one link per text leave a task, so a group of n texts never makes n * n rows.

Words are what stands between white space, in lower case. A text of one to four words has one
sequence, itself; equal texts are linked. A NULL or blank text has no links. Rows with the same id
and text are one document with several copies; rows with the same id but other texts are told apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conversio.llm import arrays
from conversio.llm.groups import block_pairs, connected_groups, content_key, row_key, spread_labels
from conversio.session import checkpoint_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
MAX_HASHES = 128
#: Texts, and word sequences, that one side of a comparison holds on average at most.
BLOCK_TEXTS = 1500
BLOCK_SHINGLES = 2_000_000


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the most selective rows that reach the recall with so many hashes."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        hit = similarity**rows
        bands = 1 if hit == 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def shingles(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct word sequences by row, piece by piece: (first row, rows, hashes, row of each hash)."""
    for first, data, bounds in arrays.pieces(pc.utf8_lower(column)):
        words = arrays.words(data, bounds)
        hashes = arrays.SegmentHasher(data)(words.start, words.end)
        grams, at = arrays.windows(hashes, words.row, SHINGLE_WORDS)
        row = words.row[at]
        short = (words.per_row > 0) & (words.per_row < SHINGLE_WORDS)
        begin = np.cumsum(words.per_row) - words.per_row
        whole = np.array([int.from_bytes(hashes[b : b + n].tobytes(), "little") % (2**61 - 1) for b, n in zip(begin[short], words.per_row[short], strict=True)], dtype=np.uint64)
        grams, row = np.concatenate([grams, whole]), np.concatenate([row, np.flatnonzero(short)])
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        yield first, len(bounds) - 1, grams[new], row[new]


def _signatures(bands: int, rows: int) -> object:
    factors = arrays.mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, grams, row in shingles(batch.column("text")):
                full, begin = np.unique(row, return_index=True)
                band = np.zeros((bands, len(full)), dtype=np.uint64)
                if len(full):
                    for k, factor in enumerate(factors):
                        lowest = np.minimum.reduceat(grams * factor, begin)
                        band[k // rows] = arrays.mix(band[k // rows] + lowest + np.uint64(k))
                size = np.bincount(row, minlength=n)
                offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))]).astype(np.int32)
                own = batch.slice(first, n)
                values = pa.array(band.T.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("key"), pa.array(size), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "key", "size", "bands"])

    return sign


def shared_counts(gram: np.ndarray, text: np.ndarray, n: int, rare: int = 16) -> np.ndarray:
    """How many sequences each two of n texts share; ``gram`` and ``text`` list every text's set."""
    order = np.lexsort((text, gram))
    gram, text = gram[order], text[order]
    begin = np.flatnonzero(np.diff(gram, prepend=gram[:1] ^ np.uint64(1)))
    count = np.diff(np.append(begin, len(gram)))
    shared = np.zeros((n, n), dtype=np.float32)
    of = np.repeat(np.arange(len(begin)), count)
    few = count[of] <= rare
    low_of, low_text = of[few], text[few]
    for step in range(1, rare):
        same = low_of[step:] == low_of[:-step]
        np.add.at(shared, (low_text[:-step][same], low_text[step:][same]), 1)
    shared += shared.T
    often = np.flatnonzero(count > rare)
    for lo in range(0, len(often), 2048):
        part = often[lo : lo + 2048]
        has = np.zeros((n, len(part)), dtype=np.float32)
        for k, g in enumerate(part):
            has[text[begin[g] : begin[g] + count[g]], k] = 1
        shared += has @ has.T
    return shared


def _compare(similarity: float) -> object:
    """Links among the texts of a group or of a pair of blocks: per text their number and one root."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("key").sort_values("key", ignore_index=True)
        n = len(rows)
        found = [(grams, row + first) for first, _, grams, row in shingles(pa.array(rows["text"], pa.string()))]
        gram, text = np.concatenate([g for g, _ in found]), np.concatenate([r for _, r in found])
        size = np.bincount(text, minlength=n)
        shared = shared_counts(gram, text, n)
        near = shared >= similarity * (size[:, None] + size - shared) - 1e-6
        np.fill_diagonal(near, False)
        own = rows["own"].to_numpy()
        if rows["low"].iat[0] != rows["high"].iat[0]:
            near &= own[:, None] != own
        root = spread_labels(near)
        return pd.DataFrame({"key": rows["key"], "links": near @ rows["copies"].to_numpy(dtype=np.int64), "root": rows["key"].to_numpy()[root]})

    return compare


def join_near_texts(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and links of every distinct text.

    Columns: ``key`` (of the text), ``n_links`` (other documents linked with each document that has
    this text), ``class_doc`` and ``class_key`` (id and text key of the class's first document).
    """
    checkpoint_folder(documents.sparkSession)
    bands, rows = choose_bands(similarity, recall, MAX_HASHES)
    keyed = documents.select("doc_id", "text", content_key().alias("key"))
    signed = keyed.mapInArrow(_signatures(bands, rows), "doc_id long, key binary, size long, bands array<long>")
    texts = signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")).checkpoint()

    band = texts.select("key", F.explode("bands").alias("band"))
    hubs = band.groupBy("band").agg(F.min("key").alias("hub"), F.count("*").alias("n")).filter("n > 1").select("band", "hub").checkpoint()
    group = connected_groups(band.join(hubs, "band").select(F.col("key").alias("a"), F.col("hub").alias("b"))).checkpoint()

    parts = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("grams") / BLOCK_SHINGLES))
    sizes = group.join(texts.select(F.col("key").alias("node"), "size"), "node").groupBy("root").agg(F.count("*").alias("texts"), F.sum("size").alias("grams")).select("root", parts.alias("parts")).checkpoint()
    members = (
        group.join(sizes, "root")
        .join(texts.select(F.col("key").alias("node"), "doc_id", "copies"), "node")
        .select(row_key(key=F.col("node")).alias("row_key"), "root", "copies", "parts")
    )
    compared = (
        keyed.withColumn("row_key", row_key(key=F.col("key")))
        .join(members, "row_key")
        .select("key", "text", "copies", "root", F.inline(block_pairs(F.col("parts"), F.col("key"))))
        .groupBy("root", "low", "high")
        .applyInPandas(_compare(similarity), "key binary, links long, root binary")
        .checkpoint()
    )
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected_groups(compared.select(F.col("key").alias("a"), F.col("root").alias("b")))
    placed = (
        texts.join(links, "key", "left")
        .join(classes.select(F.col("node").alias("key"), "root"), "key", "left")
        .select("key", "doc_id", F.coalesce("root", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), (F.col("size") > 0).alias("full"))
        .checkpoint()
    )
    first = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).checkpoint()
    return placed.join(first, "root").select("key", F.when(F.col("full"), F.col("n_links")).otherwise(0).alias("n_links"), "full", F.col("first.doc_id").alias("class_doc"), F.col("first.key").alias("class_key"))


def near_copies(documents: DataFrame) -> DataFrame:
    """One row per document: ``class_id`` (smallest id of its class) and ``n_links`` (documents linked with it)."""
    classes = join_near_texts(documents).checkpoint()
    own = F.when(F.col("full"), F.col("class_doc")).otherwise(F.col("doc_id"))
    return documents.select("doc_id", content_key().alias("key")).join(classes, "key").select("doc_id", own.alias("class_id"), "n_links")


def is_blank(text: str = "text") -> Column:
    """Whether a text has no words; NULL has none."""
    return F.coalesce(F.col(text), F.lit("")).rlike(r"^[ \t-\r]*$")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """Keep the first document of every class, once; documents without words all stay."""
    classes = join_near_texts(documents)
    first = classes.filter("full").select(row_key("class_doc", F.col("class_key")).alias("row_key")).distinct().checkpoint()
    rows = documents.withColumn("row_key", row_key())
    kept = rows.filter(~is_blank()).join(first, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.unionByName(rows.filter(is_blank())).drop("row_key")
