"""Connected groups, and pairs of blocks for groups that are too large for one task."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conversio.session import checkpoint_folder


def content_key(text: str = "text") -> Column:
    """A 128-bit key of a text; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def row_key(doc_id: str = "doc_id", key: Column | None = None) -> Column:
    """A 128-bit key of a document's id and text, so that repeated or missing ids stay apart."""
    number = F.coalesce(F.col(doc_id).cast("string"), F.lit("none"))
    return F.unhex(F.md5(F.concat(number.cast("binary"), content_key() if key is None else key)))


def written(rows: DataFrame) -> DataFrame:
    """The rows read back from a new table in the checkpoint folder.

    Unlike a checkpoint, a table carries nothing of the plan that made it, which in a loop of joins
    would double in every round.
    """
    path = f"{checkpoint_folder(rows.sparkSession)}/links-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``; written out, so that a join may split a large key."""
    return written(edges.groupBy("a").agg(F.min("b").alias("low")))


def _distinct(links: DataFrame) -> DataFrame:
    return written(links.distinct())


def connected_groups(edges: DataFrame) -> DataFrame:
    """The smallest member (``root``) of each node's group, from links in columns ``a`` and ``b``.

    Alternates large-star and small-star steps until every node hangs from its root. Each step sums
    by node before it shuffles, and the links are written to the checkpoint folder between rounds.
    Nodes without a link to another node are left out.
    """
    links = _distinct(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.union(links.select("b", "a"))
        large = _distinct(both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        small = large.join(_nearest(large), "a")
        links = _distinct(small.select("a", F.col("low").alias("b")).union(small.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def block_pairs(parts: Column, salt: Column) -> Column:
    """Pairs of blocks that a member of a group has to meet, if the group is cut into ``parts`` blocks.

    Any two members share exactly one pair of blocks (low, high) in which they are to be compared:
    members of one block meet in (block, block), others in the pair of their blocks.
    """
    own = F.pmod(F.xxhash64(salt), parts).cast("int")
    other = F.sequence(F.lit(0), parts.cast("int") - 1)
    return F.transform(other, lambda k: F.struct(F.least(own, k).alias("low"), F.greatest(own, k).alias("high"), own.alias("own")))


def spread_labels(near: np.ndarray) -> np.ndarray:
    """The lowest index that each index is connected with, from a symmetric matrix of links."""
    label = np.arange(len(near))
    while True:
        lowest = np.minimum(label, np.where(near, label, len(near)).min(axis=1, initial=len(near)))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest
