"""Centroid clustering that remembers distances and loosens them by how far centroids have moved.

Lloyd's algorithm compares every vector with every centroid in every round. Here each vector keeps
two distances from the round in which it was last compared: to its own centroid, and to the second
nearest. All earlier centroids are kept, so a later round knows how far each one has moved in total
since then; that is at most the sum of its single moves and often far less, as centroids move to and
fro. If the loosened distances still tell the two apart, the vector stays where it is. Otherwise it
is compared with all centroids again, in whole numbers, so the result equals the plain algorithm's.

The vectors and their bounds are stored between rounds. Only the centroids pass through the driver:
every task adds up its own vectors first, and the sums are added by cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conversio.session import materialize

CLUSTERS, ROUNDS, WIDTH, SCALE = 16, 3, 64, 64
#: Scaled components are held within this bound, so that squared distances fit 64 bits.
MAX_COMPONENT = 1 << 27
#: Vectors compared at once.
BATCH_ROWS = 4096
#: Share by which bounds are widened against rounding.
SLACK = 1e-9

_STATE = "vec_id long, parts binary, cluster int, own double, other double, seen int"


def whole_vectors(embeddings: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``parts``, floor(scale * x) of each component, of the vectors with ``width`` finite components."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    fine = (F.size("x") == width) & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    held = F.transform("x", lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(float(MAX_COMPONENT))), F.lit(float(-MAX_COMPONENT)))).cast("int"))
    return embeddings.select("vec_id", x.alias("x")).filter(fine).select("vec_id", held.alias("parts"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole vectors to whole centroids."""
    top = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if 4 * vectors.shape[1] * int(top) ** 2 < 1 << 52 else np.int64  # doubles are exact up to there, and faster
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, own: np.ndarray, other: np.ndarray, seen: np.ndarray, history: list[np.ndarray]
) -> np.ndarray:
    """Bring assignments and bounds (in place) up to the last centroids; returns which vectors were compared anew.

    ``seen`` is the round of a vector's distances, or -1 for a vector never compared.
    """
    now = len(history) - 1
    anew = seen < 0
    for t in np.unique(seen[~anew]):
        moved = np.sqrt(((history[now] - history[t]).astype(float) ** 2).sum(axis=1))
        rows = np.flatnonzero(seen == t)
        # The centroid that moved most may have come nearer; for its own members, the one that moved second most.
        order = np.argsort(-moved, kind="stable")
        nearer = np.where(cluster[rows] == order[0], moved[order[1]] if len(order) > 1 else 0.0, moved[order[0]])
        anew[rows] = (own[rows] + moved[cluster[rows]]) * (1 + SLACK) + SLACK >= (other[rows] - nearer) * (1 - SLACK)
    rows = np.flatnonzero(anew)
    if len(rows):
        distance = squared_distances(vectors[rows], history[now])
        cluster[rows] = best = distance.argmin(axis=1)  # the first of equal distances
        at = np.arange(len(rows))
        own[rows] = np.sqrt(distance[at, best].astype(float))
        distance[at, best] = np.iinfo(np.int64).max
        other[rows] = np.sqrt(distance.min(axis=1).astype(float)) if distance.shape[1] > 1 else np.inf
        seen[rows] = now
    return anew


def _batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(low, BATCH_ROWS)
            yield part, np.frombuffer(b"".join(part.column("parts").to_pylist()), dtype="<i4").astype(np.int64).reshape(-1, width)


def _assign(history: list[np.ndarray], width: int) -> object:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _batches(batches, width):
            state = [part.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "own", "other", "seen")]
            reassign(vectors, *state, history)
            columns = [part.column("vec_id"), part.column("parts"), *map(pa.array, state)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "parts", "cluster", "own", "other", "seen"])

    return assign


def _sums(width: int, clusters: int) -> object:
    """Number and component sums of a task's vectors in each cluster."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(clusters, dtype=np.int64), np.zeros((clusters, width), dtype=np.int64)
        for part, vectors in _batches(batches, width):
            cluster = part.column("cluster").to_numpy()
            count += np.bincount(cluster, minlength=clusters)
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(axis=0)
        used = np.flatnonzero(count)
        rows = [pa.array(used, pa.int32()), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, ["cluster", "n", "total"])

    return add


def _moved(state: DataFrame, last: np.ndarray) -> np.ndarray:
    """The floored means of the clusters' vectors; an empty cluster keeps its centroid."""
    clusters, width = last.shape
    parts = state.select("parts", "cluster").mapInArrow(_sums(width, clusters), "cluster int, n long, total array<long>")
    sums = parts.select("cluster", "n", F.posexplode("total").alias("at", "s")).groupBy("cluster", "at")
    exact = sums.agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n"))
    out = last.copy()
    for r in exact.collect():  # clusters x components rows
        out[r["cluster"], r["at"]] = int(r["s"]) // r["n"]
    return out


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Cluster of every usable vector: ``vec_id``, ``cluster``, ``distance`` (squared, to the final centroid),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Left out are vectors that are NULL, have another number of components, or hold a NULL or
    non-finite one. The first centroids are the vectors with the smallest hashes of seed and id, so
    with fewer vectors than clusters there are fewer clusters. Repeated ids and rows count as often
    as they occur. Components of more than 2^27 after scaling are held at that bound.
    """
    vectors = whole_vectors(embeddings, width, scale)
    text = F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string"))
    first = vectors.orderBy(F.sha2(text.cast("binary"), 256).asc_nulls_last(), "parts").limit(clusters).collect()
    if not first:
        return vectors.select("vec_id", *[F.lit(0).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    history = [np.array([r["parts"] for r in first], dtype=np.int64)]
    fresh = vectors.mapInArrow(_packed, _STATE)
    state = materialize(fresh.mapInArrow(_assign(history, width), _STATE))
    for _ in range(rounds):
        history.append(_moved(state, history[-1]))
        state = materialize(state.mapInArrow(_assign(history, width), _STATE))
    final = history[-1]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in _batches(batches, width):
            gap = own - final[part.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("cluster"), pa.array((gap * gap).sum(axis=1))], ["vec_id", "cluster", "distance"])

    measured = state.select("vec_id", "parts", "cluster").mapInArrow(measure, "vec_id long, cluster int, distance long")
    inertia = {r["cluster"]: int(r["s"]) for r in measured.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    summary = [(c, s, sum(inertia.values()), digests[c]) for c, s in inertia.items()]
    named = embeddings.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return measured.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, with empty bounds."""
    for batch in batches:
        n = batch.num_rows
        flat = batch.column("parts").flatten().to_numpy().astype("<i4").reshape(n, -1) if n else np.zeros((0, 1), "<i4")
        columns = [batch.column("vec_id"), pa.array([v.tobytes() for v in flat], pa.binary()), pa.array(np.zeros(n, np.int32)), pa.array(np.zeros(n)), pa.array(np.zeros(n)), pa.array(np.full(n, -1, np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "parts", "cluster", "own", "other", "seen"])
