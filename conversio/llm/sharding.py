"""Even shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many points of a ring, and every id hashes to a place on it. Both are fixed: a
further shard only adds points. A document goes to the shard at the next point clockwise. A shard
takes no more than its share of the rows; what overflows continues clockwise to the next point whose
shard has room. The shares differ by one row at most and add up to all rows, so the balance is exact,
and most documents stay where they are when a shard is added.

Where rows overflow follows from the counts by arc alone. That table's size depends on the ring, not
on the data, so it is the only thing that is planned outside the cluster. Within an arc rows are
ordered by their content, so another partitioning of the same table changes nothing.

NULL ids share a point of the ring, NULL texts have size 8. Repeated rows and ids take a slot each.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conversio.session import materialize

SHARDS = 24
POINTS_PER_SHARD = 128
#: Rows of an arc are numbered in so many parts.
PARTS = 8
#: The ring is looked up in so many equal sections, each with the few points that lie in it.
SECTION_BITS = 12
#: Copies of one row that a task writes at once.
COPIES = 4096


def hash_point(shard: int, point: int) -> int:
    """A fixed pseudo-random place, from 0 to 2^63 - 1, for a shard's point."""
    x = (shard * 1_000_003 + point + 1) * 0x9E3779B97F4A7C15 % 2**64
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
    return (x ^ x >> 31) >> 1


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """Place and shard of every point, in ring order."""
    return sorted((hash_point(s, p), s) for s in range(shards) for p in range(points))


def _arc(place: Column, ring: list[tuple[int, int]]) -> Column:
    """The number of the first ring point at or after a place; behind the last point comes the first."""
    shift = 63 - SECTION_BITS
    sections = [{"before": 0, "points": []} for _ in range(1 << SECTION_BITS)]
    for at, _ in ring:
        sections[at >> shift]["points"].append(at)
    before = 0
    for section in sections:
        section["before"] = before
        before += len(section["points"])
    table = F.from_json(F.lit(json.dumps(sections)), "array<struct<before int, points array<long>>>")
    own = F.get(table, F.shiftright(place, shift).cast("int"))
    return F.pmod(own["before"] + F.size(F.filter(own["points"], lambda p: p < place)), F.lit(len(ring)))


def plan_ring(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, end rank, shard, slot of the first).

    Shares differ by one at most. An arc's own shard is served first; the rest moves clockwise.
    """
    total, arcs = sum(counts), len(owners)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, placed, done = [0] * shards, [], [0] * arcs

    def take(arc: int, shard: int) -> None:
        n = min(counts[arc] - done[arc], room[shard] - filled[shard])
        if n:
            placed.append((arc, done[arc], done[arc] + n, shard, filled[shard]))
            done[arc] += n
            filled[shard] += n

    for arc, owner in enumerate(owners):
        take(arc, owner)
    for arc in range(arcs):
        step = 1
        while done[arc] < counts[arc]:
            take(arc, owners[(arc + step) % arcs])
            step += 1
    return placed


def place_documents(documents: DataFrame, shards: int = SHARDS, points: int = POINTS_PER_SHARD) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and the CRC-32 of its text."""
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    ring = ring_points(shards, points)
    # Equal rows are one until the end, so that no task has to number a much repeated one.
    rows = materialize(
        documents.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .groupBy("doc_id", "size", "text_crc32")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("place", place)
        .select("*", _arc(F.col("place"), ring).alias("arc"), F.pmod("place", F.lit(PARTS)).cast("int").alias("part"))
    )
    found = {(r["arc"], r["part"]): r["n"] for r in rows.groupBy("arc", "part").agg(F.sum("copies").alias("n")).collect()}
    by_arc = [[found.get((arc, part), 0) for part in range(PARTS)] for arc in range(len(ring))]
    pieces = []
    for arc, first, end, shard, slot in plan_ring([sum(c) for c in by_arc], [s for _, s in ring], shards):
        begin = 0
        for part, n in enumerate(by_arc[arc]):
            low, high = max(first, begin), min(end, begin + n)
            if low < high:
                pieces.append({"arc": arc, "part": part, "low": low - begin, "high": high - begin, "shard": shard, "shift": slot + low - first - (low - begin)})
            begin += n
    kind = "array<struct<arc int, part int, low long, high long, shard int, shift long>>"
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(pieces)), kind)))
    upto = F.sum("copies").over(Window.partitionBy("arc", "part").orderBy("place", "doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0))
    numbered = (
        rows.withColumn("end", upto)
        .withColumn("from", F.explode(F.sequence(F.col("end") - F.col("copies"), F.col("end") - 1, F.lit(COPIES))))
        .withColumn("rank", F.explode(F.sequence("from", F.least(F.col("from") + COPIES, F.col("end")) - 1)))
    )
    inside = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return (
        numbered.join(F.broadcast(plan), ["arc", "part"])
        .filter(inside)
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", (F.col("rank") + F.col("shift")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )
