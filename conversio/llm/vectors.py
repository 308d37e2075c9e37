"""Near-duplicate embeddings by range search on robust-pruned neighbour graphs.

Vectors with one label are dealt to cells around sampled centres; a vector near a border also joins
the neighbouring cell, and looks for its links in its own. Inside a cell, overlapping clusters each
give a graph whose neighbour lists are pruned robustly (a neighbour that a chosen one already leads to
is left out), with some farther ones added so that a tight group is not cut off from the next; the
lists are united. Equal vectors are one node of the graph. A greedy search walks from the clusters'
medoids towards every vector and, once in range, expands over everything in range. Pairs count only
if their cosine in double precision reaches the threshold. Each cell's search is audited: some
queries are compared with the whole cell, and if they lack a link, all are. Large cells are searched
by pairs of blocks.

Vectors that are NULL, zero, or hold NULL or non-finite parts, and vectors without a label, have no
links. Each row is a vector of its own, repeated ids and rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conversio.llm.groups import block_pairs, connected_groups
from conversio.session import checkpoint_folder

SIMILARITY = 0.98
#: Vectors of one label for each centre, centres of one label, and vectors of a block.
CELL_VECTORS = 4000
MAX_CENTRES = 64
BLOCK_VECTORS = 12_000
CLUSTER_VECTORS = 400
NEIGHBOURS, CANDIDATES, SPARE = 16, 48, 4
#: Beyond the candidates, neighbours are taken at ranks that grow by this factor.
RANK_STEP = 1.5
#: Queries of a cell that are compared with all its vectors.
AUDITED = 64
BEAM = 8
#: Queries that walk together; few enough for their marks to stay in a processor's cache.
QUERIES = 128
ALPHA = 1.2


def robust_neighbours(unit: np.ndarray) -> np.ndarray:
    """Pruned neighbour lists of a cluster, -1 where there are fewer."""
    n = len(unit)
    distance = np.sqrt(np.maximum(2 - 2 * unit @ unit.T, 0))
    np.fill_diagonal(distance, np.inf)
    width = min(CANDIDATES, n - 1)
    order = np.argsort(distance, axis=1)
    near = order[:, :width]
    row = np.arange(n)
    own = distance[row[:, None], near]
    lists = [near[:, k] for k in range(min(SPARE, width))]
    free = np.ones((n, width), dtype=bool)
    for _ in range(min(NEIGHBOURS, width)):
        some = free.any(axis=1)
        pick = near[row, free.argmax(axis=1)]
        lists.append(np.where(some, pick, -1))
        free &= (ALPHA * distance[pick[:, None], near] > own) & (near != pick[:, None])
    # Vectors with many closer ones need a way out of their group.
    rank = CANDIDATES
    while rank < n - 1:
        lists.append(order[:, rank])
        rank = int(rank * RANK_STEP)
    return np.column_stack(lists) if lists else np.full((n, 0), -1)


def build_graph(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The united graph of overlapping clusters: first neighbour of each vector, neighbours, medoids."""
    n = len(unit)
    centres = unit[np.linspace(0, n - 1, max(1, n // CLUSTER_VECTORS)).astype(int)]
    closest = np.argsort(-(unit @ centres.T), axis=1)[:, :2]
    edges, medoids = [np.zeros((0, 2), dtype=np.int64)], []
    for c in range(len(centres)):
        members = np.flatnonzero((closest == c).any(axis=1))
        if not len(members):
            continue
        part = unit[members]
        medoids.append(members[np.argmax(part @ part.mean(axis=0))])
        for low in range(0, len(members), 4 * CLUSTER_VECTORS):
            own = members[low : low + 5 * CLUSTER_VECTORS]
            lists = robust_neighbours(unit[own])
            at, k = np.nonzero(lists >= 0)
            pair = np.column_stack([own[at], own[lists[at, k]]])
            edges += [pair, pair[:, ::-1]]
    edges = np.unique(np.concatenate(edges), axis=0)
    return np.searchsorted(edges[:, 0], np.arange(n + 1)), edges[:, 1], np.unique(medoids)


def _expand(begin: np.ndarray, to: np.ndarray, query: np.ndarray, node: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a neighbour of its node that the query has not seen; marks them as seen."""
    count = begin[node + 1] - begin[node]
    at = np.repeat(begin[node] - np.cumsum(count) + count, count) + np.arange(count.sum())
    flat = np.repeat(query, count) * seen.shape[1] + to[at]
    flat = np.sort(flat[~seen.ravel()[flat]])
    flat = flat[np.diff(flat, prepend=-1) > 0]
    seen.ravel()[flat] = True
    return flat // seen.shape[1], flat % seen.shape[1]


def range_search(unit: np.ndarray, queries: np.ndarray, similarity: float = SIMILARITY) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) of indices with at least the given cosine, some queries at a time."""
    begin, to, medoids = build_graph(unit)
    for low in range(0, len(queries), QUERIES):
        own = queries[low : low + QUERIES]
        seen = np.zeros((len(own), len(unit)), dtype=bool)
        seen[:, medoids] = True
        query, node = np.repeat(np.arange(len(own)), len(medoids)), np.tile(medoids, len(own))
        found_query, found_node = [], []
        best = np.full(len(own), -2.0)
        while len(query):
            cosine = np.einsum("ij,ij->i", unit[own[query]], unit[node])
            near = cosine >= similarity
            found_query.append(query[near])
            found_node.append(node[near])
            # In range everything is expanded; before that, the few best of each step that brings a query closer.
            order = np.lexsort((-cosine, query))
            place = np.arange(len(query)) - np.searchsorted(query[order], query[order])
            leads = np.zeros(len(query), dtype=bool)
            leads[order] = place < BEAM
            top = np.full(len(own), -2.0)
            np.maximum.at(top, query, cosine)
            closer = top > best
            best = np.maximum(best, top)
            go = near | (leads & closer[query] & (best[query] < similarity))
            query, node = _expand(begin, to, query[go], node[go], seen)
        query, node = np.concatenate(found_query), np.concatenate(found_node)
        other = own[query] != node
        yield own[query[other]], node[other]


def audit_recall(unit: np.ndarray, sample: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Share of the true pairs of some queries that the search finds."""
    true = sum(len(q) for q, _ in full_search(unit, sample, similarity))
    return sum(len(q) for q, _ in range_search(unit, sample, similarity)) / true if true else 1.0


def full_search(unit: np.ndarray, queries: np.ndarray, similarity: float = SIMILARITY) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of ``range_search``, from comparing every query with every vector."""
    for low in range(0, len(queries), QUERIES):
        own = queries[low : low + QUERIES]
        query, node = np.nonzero(unit[own] @ unit.T >= similarity)
        other = own[query] != node
        yield own[query[other]], node[other]


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked nodes in place; a group's label is its lowest node."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label != label[label]).any():
            label[:] = label[label]


def _search_cell(similarity: float) -> object:
    """Links of a cell's vectors, and the lowest row that each is connected with inside the cell."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("row").sort_values("row", ignore_index=True)
        across = rows["low"].iat[0] != rows["high"].iat[0]
        part = rows["own"].to_numpy() if across else np.zeros(len(rows), dtype=np.int64)
        every = np.stack(rows["unit"].to_numpy())
        # Equal vectors of a block are one node, with the number of its rows as weight.
        same = np.column_stack([every, part]).view(f"V{8 * (every.shape[1] + 1)}").ravel() if len(rows) else every
        _, first, node_of = np.unique(same, return_index=True, return_inverse=True)
        unit, part, home = every[first], part[first], np.zeros(len(first), dtype=bool)
        home[node_of[rows["home"].to_numpy()]] = True
        weight = np.bincount(node_of)
        links = np.zeros(len(first), dtype=np.int64) if across else weight - 1
        label, queries = np.arange(len(first)), np.flatnonzero(home)
        sample = queries[:: max(1, len(queries) // AUDITED)]
        find = range_search if audit_recall(unit, sample, similarity) == 1 else full_search
        for query, node in find(unit, queries, similarity):
            if across:
                other = part[query] != part[node]
                query, node = query[other], node[other]
            links += np.bincount(query, weight[node], minlength=len(first)).astype(np.int64)
            unite(label, query, node)
        lowest = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(lowest, label[node_of], rows["row"].to_numpy())
        return pd.DataFrame({"row": rows["row"], "links": np.where(rows["home"], links[node_of], 0), "lowest": lowest[label[node_of]]})

    return search


def _deal_to_cells(centres: dict[int, np.ndarray], similarity: float) -> object:
    """Rows of each vector for its own cell and for every cell that may hold one of its links.

    Linked vectors are at most ``reach`` apart, so one that is closer to another centre is closer by
    no more than that share of the distance between the two centres.
    """
    reach = float(np.sqrt(2 - 2 * similarity)) + 1e-9

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                near = np.stack(rows["unit"].to_numpy()) @ centres[label].T
                home = near.argmax(axis=1)
                gap = np.linalg.norm(centres[label][home][:, None] - centres[label][None], axis=2)
                at, cell = np.nonzero(near.max(axis=1)[:, None] - near <= reach * gap)
                out = rows.iloc[at][["row", "label", "unit"]]
                yield out.assign(cell=cell.astype(np.int32), home=home[at] == cell)

    return deal


def link_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and component of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    spark = embeddings.sparkSession
    checkpoint_folder(spark)
    rows = embeddings.select("vec_id", "label", "embedding", F.monotonically_increasing_id().alias("row")).checkpoint()
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("parts", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (
        rows.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull())
        .select("row", "label", parts.alias("parts"))
        .filter(finite)
        .withColumn("top", F.array_max(F.transform("parts", F.abs)))
        .filter("top > 0")
        .withColumn("parts", F.transform("parts", lambda x: x / F.col("top")))
        .withColumn("size", F.sqrt(F.aggregate("parts", F.lit(0.0), lambda s, x: s + x * x)))
        .select("row", F.struct("label", F.size("parts").alias("width")).alias("kind"), F.transform("parts", lambda x: x / F.col("size")).alias("unit"))
        .withColumn("label", F.xxhash64("kind"))
        .drop("kind")
        .checkpoint()
    )
    counts = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}
    wanted = {label: min(MAX_CENTRES, -(-n // CELL_VECTORS)) for label, n in counts.items()}
    most = max(wanted.values(), default=0)
    picked = usable.withColumn("at", F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("row")))).filter(F.col("at") <= most).select("label", "at", "unit").collect()
    centres = {label: np.array([r.unit for r in picked if r.label == label and r.at <= n]) for label, n in wanted.items()}
    dealt = usable.mapInPandas(_deal_to_cells(centres, similarity), "row long, label long, unit array<double>, cell int, home boolean").checkpoint()
    sizes = dealt.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts")).checkpoint()
    found = (
        dealt.join(F.broadcast(sizes), ["label", "cell"])
        .select("row", "unit", "home", "label", "cell", F.inline(block_pairs(F.col("parts"), F.col("row"))))
        .groupBy("label", "cell", "low", "high")
        .applyInPandas(_search_cell(similarity), "row long, links long, lowest long")
        .checkpoint()
    )
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    group = connected_groups(found.select(F.col("row").alias("a"), F.col("lowest").alias("b"))).withColumnRenamed("node", "row")
    placed = rows.select("row", "vec_id").join(links, "row", "left").join(group, "row", "left").withColumn("root", F.coalesce("root", "row")).checkpoint()
    first = placed.groupBy("root").agg(F.min("vec_id").alias("component_id")).checkpoint()
    return placed.join(first, "root").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
