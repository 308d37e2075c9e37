"""Packing whole documents into as few training sequences as possible, by a grouping genetic algorithm.

A document is only cut if it is longer than a sequence; its full pieces are sequences of their own.
All shorter pieces are dealt evenly to blocks of bounded size. On each block several islands work,
every one with a population of packings of the same pieces. A crossover puts whole well-filled
sequences of one parent into the other, takes out the sequences that now hold a piece twice, and
fits the pieces this displaces into the fullest sequence that has room, longest first. After some
generations an island's best packing moves to the next island, whose population it joins.
An island stops early once a packing needs no more sequences than the block's tokens fill.

Tokens are counted in one pass over the texts. After that only lengths travel.
"""

from __future__ import annotations

import functools
import json
import random
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conversio.llm import bpe
from conversio.session import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Pieces of a block, islands of a block, and rounds after which elites move on.
BLOCK_PIECES, ISLANDS, EPOCHS = 8192, 3, 2
POPULATION, GENERATIONS = 4, 12

#: A sequence in the making: its free tokens and the pieces in it.
Bin = tuple[int, list[int]]


@functools.lru_cache(maxsize=2)
def byte_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding of a byte-level vocabulary file, whose ids stand in the order of their merges."""
    stored = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
    symbols = bpe.byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_text(text: str, tokenizer_json: str) -> np.ndarray:
    """The ids of a whole text."""
    try:
        return byte_encoding(tokenizer_json).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern gives up on millions of blanks in a row
        return np.frombuffer(bpe.codec(tokenizer_json).encode([text])[0], dtype="<u4")


def cut_documents(documents: DataFrame, tokenizer_json: str, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``window`` tokens: doc_id, piece, start, length and ids_crc32; the first may be shorter."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode_text(text.as_py() or "", shared.value), np.uint32(SEPARATOR)).astype("<u4")
                raw, end = memoryview(ids).cast("B"), (len(ids) - 1) % window + 1
                start = 0
                for piece in range(-(-len(ids) // window)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(raw[4 * start : 4 * end])))
                    start, end = end, end + window
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return documents.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def best_fit(lengths: list[int], pieces: Iterable[int], bins: list[Bin], window: int) -> list[Bin]:
    """Put each piece, in order, into the fullest of the bins that has room, or into a new one."""
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0  # bit f is set if some bin has f free tokens
    for free, held in bins:
        by_room.setdefault(free, []).append(held)
        rooms |= 1 << free
    for k in pieces:
        size = lengths[k]
        if fitting := rooms >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            same = by_room[free]
            held = same.pop()
            if not same:
                rooms ^= 1 << free
        else:
            free, held = window, []
        held.append(k)
        by_room.setdefault(free - size, []).append(held)
        rooms |= 1 << (free - size)
    return [(free, held) for free, same in by_room.items() for held in same]


def cross(a: list[Bin], b: list[Bin], lengths: list[int], window: int, rng: random.Random) -> list[Bin]:
    """A packing with some of the fullest bins of ``a``, the bins of ``b`` that share no piece with
    them, and all other pieces fitted in anew."""
    order = sorted(range(len(a)), key=lambda i: a[i][0])
    injected = [a[i] for i in order[: 1 + len(a) // 2] if rng.random() < 0.7]
    taken = {k for _, held in injected for k in held}
    kept, displaced = [], []
    for free, held in b:
        # Badly filled bins are dissolved too, so that their pieces can fill others.
        if free > window // 16 or not taken.isdisjoint(held):
            displaced += [k for k in held if k not in taken]
        else:
            kept.append((free, held))
    displaced.sort(key=lambda k: -lengths[k])
    return best_fit(lengths, displaced, [(free, held[:]) for free, held in injected + kept], window)


def worth(packing: list[Bin]) -> tuple[int, int]:
    """Smaller is better: fewer bins, then free tokens gathered in few of them."""
    return len(packing), -sum(free * free for free, _ in packing)


def evolve(lengths: list[int], guests: list[list[Bin]], window: int, rng: random.Random) -> list[Bin]:
    """The best packing of an island after some generations."""
    least = -(-sum(lengths) // window)
    population = guests[:]
    while len(population) < POPULATION and all(len(p) > least for p in population):
        order = list(range(len(lengths)))
        rng.shuffle(order)
        population.append(best_fit(lengths, order, [], window))
    population.sort(key=worth)
    for _ in range(GENERATIONS):
        if len(population[0]) <= least:
            break
        a, b = rng.sample(population, 2)
        population = sorted([*population, cross(a, b, lengths, window, rng)], key=worth)[:POPULATION]
    return population[0]


_ROWS = "block long, island int, guest boolean, row long, length long, bin int, offset long, used int"


def _epoch(number: int, window: int) -> object:
    """One island's generations; its result stays and also visits the next island."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        block, island = int(rows["block"].iat[0]), int(rows["island"].iat[0])
        own = rows[~rows["guest"]].sort_values("row", ignore_index=True)
        lengths = own["length"].tolist()
        packings = []
        for _, packed in rows[rows["bin"] >= 0].groupby("guest"):
            bins = packed.sort_values("row")["bin"].to_numpy()
            held = np.split(np.argsort(bins, kind="stable"), np.cumsum(np.bincount(bins))[:-1])
            packings.append([(window - sum(lengths[k] for k in h), h) for h in map(np.ndarray.tolist, held)])
        best = evolve(lengths, packings, window, random.Random(f"{number}:{block}:{island}"))
        place, offset = np.zeros(len(own), np.int32), np.zeros(len(own), np.int64)
        for b, (_, held) in enumerate(best):
            at = 0
            for k in held:
                place[k], offset[k] = b, at
                at += lengths[k]
        stays = own.assign(bin=place, offset=offset, used=len(best))
        return pd.concat([stays, stays.assign(guest=True, island=(island + 1) % ISLANDS)])

    return run


def pack_whole_documents(documents: DataFrame, tokenizer_json: str, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and its offset there.

    A NULL or empty text is a lone separator. Repeated rows and ids are packed as rows of their own.
    """
    pieces = materialize(cut_documents(documents, tokenizer_json, window).withColumn("row", F.monotonically_increasing_id()))
    short = pieces.filter(F.col("length") < window)
    blocks = max(1, -(-short.count() // BLOCK_PIECES))
    islands = short.select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.lit(False).alias("guest"),
        "row",
        "length",
        F.lit(-1).alias("bin"),
        F.lit(0).cast("long").alias("offset"),
        F.lit(0).alias("used"),
    )
    for number in range(EPOCHS):
        islands = islands.groupBy("block", "island").applyInPandas(_epoch(number, window), _ROWS)
    packed = materialize(islands.filter("NOT guest").drop("guest"))
    best = packed.groupBy("block").agg(F.min(F.struct("used", "island")).alias("best")).select("block", "best.island")
    placed = packed.join(best, ["block", "island"]).select("row", (F.col("block") * window * BLOCK_PIECES + F.col("bin")).alias("sequence_id"), "offset")
    # A full piece is a sequence of its own, with a negative number.
    return pieces.join(placed, "row", "left").select(
        "doc_id",
        F.col("piece").cast("int").alias("piece"),
        "start",
        "length",
        "ids_crc32",
        F.coalesce("sequence_id", -1 - F.col("row")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
    )
