"""Approximate nearest neighbours by inner product over learned partitions.

On a bounded sample, a graph links every vector to its nearest neighbours and
is cut into parts of equal size that keep neighbours together. A small
classifier then learns the part of a vector from the vector alone. It places
every vector of the table in its likeliest part and sends each query to its
several likeliest parts, where all members are ranked exactly. How many parts
a query searches follows from the recall that held-out vectors of the sample
reach, so vectors with clear clusters take few and those without take many.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import hashed_sample, store
from refinery.session import read_table

TOP = 20
# About how many vectors the partition is learned from, drawn by a hash of their id.
SAMPLE_ROWS = 8_000
PARTS = 64
# Share of a query's true neighbours that the searched parts should hold.
RECALL = 0.94
# Most rows of either side that meet in one task at a time.
BLOCK_ROWS = 20_000
GRAPH_NEIGHBOURS = 10


class Router(NamedTuple):
    """A classifier with one hidden layer that rates every part for a vector."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def rate(self, vectors: np.ndarray) -> np.ndarray:
        """One row of ratings per vector, higher for likelier parts. Only a vector's direction counts."""
        scaled = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
        return np.maximum(scaled @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias


def _neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indices of every vector's ``k`` nearest others."""
    rows = []
    for at in range(0, len(vectors), 200):
        scores = vectors[at: at + 200] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        rows.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(rows)


def _balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into ``parts`` of equal size (within a twentieth) with few links between them."""
    n = len(vectors)
    # Start from median cuts along the main direction of each piece.
    part, pieces = np.zeros(n, np.int64), [np.arange(n)]
    while len(pieces) < parts:
        piece = pieces.pop(int(np.argmax([len(p) for p in pieces])))
        centred = vectors[piece] - vectors[piece].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = piece[np.argsort(centred @ direction, kind="stable")]
        pieces += [order[: len(order) // 2], order[len(order) // 2:]]
    for i, piece in enumerate(pieces):
        part[piece] = i
    room = int(np.ceil(n / parts * 1.05))
    sources = np.repeat(np.arange(n), graph.shape[1])
    for _ in range(rounds):
        links = np.zeros((n, parts))
        np.add.at(links, (sources, part[graph.ravel()]), 1)
        np.add.at(links, (graph.ravel(), part[sources]), 1)
        gain = links - links[np.arange(n), part][:, None]
        wish = gain.argmax(axis=1)
        best = gain[np.arange(n), wish]
        sizes, moved = np.bincount(part, minlength=parts), 0
        # Largest gains first, as long as the wished part has room.
        for i in np.argsort(-best, kind="stable"):
            if best[i] <= 0:
                break
            if sizes[wish[i]] < room:
                sizes[part[i]] -= 1
                sizes[wish[i]] += 1
                part[i] = wish[i]
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTS, width: int = 64, steps: int = 300, rate: float = 0.02) -> Router:
    """Learn balanced parts of the sample's neighbour graph and a classifier that predicts them."""
    scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    parts = max(1, min(parts, len(scaled) // 50))
    random = np.random.default_rng(0)
    d = scaled.shape[1]
    params = [random.normal(0, (2 / d) ** 0.5, (d, width)), np.zeros(width),
              random.normal(0, (1 / width) ** 0.5, (width, parts)), np.zeros(parts)]
    if parts == 1:
        return Router(*params)
    graph = _neighbour_graph(scaled, min(GRAPH_NEIGHBOURS, len(scaled) - 1))
    part = _balanced_parts(scaled, graph, parts)
    # A query wants the parts of its neighbours, so these count beside a vector's own.
    target = (np.eye(parts)[part] + np.eye(parts)[part[graph]].mean(axis=1)) / 2
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        hidden = np.maximum(scaled @ params[0] + params[1], 0)
        ratings = hidden @ params[2] + params[3]
        p = np.exp(ratings - ratings.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) / len(scaled)
        back = (error @ params[2].T) * (hidden > 0)
        for i, g in enumerate((scaled.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g**2
            params[i] = params[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Router(*params)


def parts_to_search(router: Router, queries: np.ndarray, others: np.ndarray, near: int, recall: float) -> int:
    """How many of its likeliest parts a query must search to meet ``recall`` of its ``near`` nearest ``others``."""
    n_parts = len(router.out_bias)
    if n_parts == 1:
        return 1
    nearest = np.argpartition(-(queries @ others.T), near - 1, axis=1)[:, :near]
    place = np.argsort(np.argsort(-router.rate(queries), axis=1, kind="stable"), axis=1)
    needed = np.take_along_axis(place, router.rate(others).argmax(axis=1)[nearest], axis=1)
    met = np.cumsum(np.bincount(needed.ravel(), minlength=n_parts)) / needed.size
    return int(np.searchsorted(met, recall)) + 1


def fit_search(sample: np.ndarray, rows: int, top: int = TOP, parts: int = PARTS, recall: float = RECALL) -> tuple[Router, int]:
    """A router learned from four fifths of the sample, and how many parts to search, measured on the last fifth.

    ``rows`` is the size of the sampled table. A share of the table holds the
    same share of a vector's ``top`` neighbours, so that many of the sample's
    count. Equal vectors count once.
    """
    distinct = np.unique(sample, axis=0)
    held_out = np.arange(len(distinct)) % 5 == 0
    router = fit_router(distinct[~held_out], parts)
    near = min(max(1, round(top * len(sample) / rows)), max(1, np.count_nonzero(~held_out)))
    return router, parts_to_search(router, distinct[held_out], distinct[~held_out], near, recall)


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows that can take part.

    Left out are NULL ids and vectors that are NULL, empty, zero or hold a
    NULL or non-finite component. An id with several vectors keeps the
    smallest, compared component by component.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    typed = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return typed.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).groupBy("id").agg(
        F.min("vector").alias("vector"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _best(queries: pd.DataFrame, members: pd.DataFrame, top: int) -> pd.DataFrame:
    """Each query's ``top`` nearest members, ties to the smaller id."""
    q, m = _matrix(queries["asked"]), _matrix(members["vector"])
    ids, found = members["id"].to_numpy(), []
    for at in range(0, len(q), 500):
        scores = q[at: at + 500] @ m.T
        scores[queries["id"].to_numpy()[at: at + 500, None] == ids] = -np.inf
        least = np.partition(scores, -min(top, len(m)), axis=1)[:, -min(top, len(m))]
        for i, row in enumerate(scores):
            # The product's last digits depend on the block, so those at the edge are scored again one by one.
            near = np.flatnonzero((row >= least[i] - 1e-9 * abs(least[i])) & (row > -np.inf))
            exact = (m[near] * q[at + i]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:top]
            found.append(pd.DataFrame({"query_id": queries["id"].iloc[at + i], "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(found)


def nearest_neighbours(rows: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", top: int = TOP,
                       parts: int = PARTS, recall: float = RECALL, sample_rows: int = SAMPLE_ROWS,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest other rows.

    ``is_query`` picks the queries by ``id_col``; every usable row (see
    :func:`usable_vectors`) is a candidate for every other. The score is the
    inner product in double precision, and ties go to the smaller id. About
    ``recall`` of the true neighbours are found, at least. Rows
    whose vectors differ in length from most of the sample take no part.
    Parts and queries beyond ``block_rows`` are dealt into blocks that meet
    one by one, so no task holds a whole part. Without usable rows the result
    is empty.
    """
    spark = rows.sparkSession
    schema = "query_id long, vec_id long, score double"
    usable = store(usable_vectors(rows, id_col, vector_col), "vectors")
    sample = hashed_sample(usable, "id", sample_rows).select("vector").toPandas()["vector"]
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(sample.map(len).mode()[0])
    router, probes = fit_search(_matrix(sample[sample.map(len) == size]), usable.count(), top, parts, recall)
    n_parts = len(router.out_bias)

    @F.pandas_udf("array<int>")
    def likeliest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            ratings = router.rate(_matrix(vectors)) if len(vectors) else np.zeros((0, n_parts))
            yield pd.Series(list(np.argsort(-ratings, axis=1, kind="stable")[:, :probes].astype(np.int32)), dtype=object)

    routed = store(usable.where(F.size("vector") == size).withColumn("parts", likeliest("vector")), "routed-vectors")
    # Of equal vectors only the smallest ids can be among a query's nearest, whatever the query.
    equal = Window.partitionBy("vector").orderBy("id")
    members = routed.withColumn("at", F.row_number().over(equal)).where(F.col("at") <= top + 1).select(
        "id", "vector", F.col("parts")[0].alias("part"))
    queries = routed.withColumnRenamed("id", id_col).where(is_query).select(
        F.col(id_col).alias("id"), F.col("vector").alias("asked"), F.explode("parts").alias("part"))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("part").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    # One row per part: how many blocks of members and of queries it has.
    grid = F.broadcast(store(blocks(members, "m").join(blocks(queries, "q"), "part"), "part-blocks"))

    def block_of(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    placed = members.join(grid, "part").select("id", "vector", "part", block_of("m").alias("mb"), every("q").alias("qb"))
    asked = queries.join(grid, "part").select("id", "asked", "part", every("m").alias("mb"), block_of("q").alias("qb"))

    def rank(q: pd.DataFrame, m: pd.DataFrame) -> pd.DataFrame:
        if q.empty or m.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(q, m, top)

    key = ["part", "mb", "qb"]
    found = asked.groupBy(*key).cogroup(placed.groupBy(*key)).applyInPandas(rank, schema)
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
