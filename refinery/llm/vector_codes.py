"""Compress vectors into short codes, one byte for each of their parts.

A vector is scaled to whole numbers and cut into equal parts. Every part
position has a codebook of up to 256 entries, and a part's byte names the
entry nearest to it.

The nearest entries of many parts are found together: distinct parts form a
trie, one dimension a level. Walking down, a node adds its dimension to the
distances from all entries that its parent has summed up, so parts with a
common beginning share that work, and a leaf takes the least.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.storage import store
from refinery.session import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled components beyond this are cut to it, so that no sum of squares overflows.
LARGEST = 1 << 26
# Trie nodes whose distances are held at a time on each level.
NODES = 4096
# Vectors whose parts share a trie.
BATCH = 20_000


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``: the index of its nearest entry, the lowest on a tie, and the squared distance."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    # Where a prefix of each length starts in the ordered parts: the trie's nodes, level by level.
    new = np.logical_or.accumulate(np.diff(ordered, axis=0, prepend=ordered[:1]) != 0, axis=1)
    new[:1] = True
    levels = [np.flatnonzero(new[:, d]) for d in range(parts.shape[1])]
    parents = [np.searchsorted(above, below, "right") - 1 for above, below in zip(levels, levels[1:])]
    best, least = np.empty(len(levels[-1]), np.int64), np.empty(len(levels[-1]), np.int64)

    def descend(depth: int, start: int, end: int, above: np.ndarray) -> None:
        values = ordered[levels[depth][start:end], depth]
        distances = above + (values[:, None] - entries[:, depth]) ** 2
        if depth == len(levels) - 1:
            best[start:end] = distances.argmin(axis=1)
            least[start:end] = distances[np.arange(end - start), best[start:end]]
            return
        first, last = np.searchsorted(parents[depth], [start, end])
        for at in range(first, last, NODES):
            to = min(at + NODES, last)
            descend(depth + 1, at, to, distances[parents[depth][at:to] - start])

    for at in range(0, len(levels[0]), NODES):
        descend(0, at, min(at + NODES, len(levels[0])), np.zeros((1, len(entries)), np.int64))
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(new[:, -1]) - 1
    return best[leaf], least[leaf]


def scaled_parts(vectors: np.ndarray, parts: int, scale: int = SCALE) -> np.ndarray:
    """Vectors as whole numbers, rounded down, by vector, part and place within the part."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1)


def usable_rows(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is not NULL or empty and holds no NULL or non-finite component."""
    return rows.where(F.coalesce((F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))


def fit_codebooks(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks by part, entry and place within the part, fitted to all usable rows.

    Entries start as the parts of the vectors with the smallest ids (NULL
    last, ties by the vector); fewer vectors give fewer entries. Each round
    assigns every part to its nearest entry and moves each entry to the mean
    of its parts, rounded down; an entry without parts stays. Tasks pass on
    one sum per entry. Vectors as long as that of the smallest id take part;
    without any, or if that length is no multiple of ``parts``, the codebooks
    are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = usable_rows(rows, vector_col)
    first = [r[0] for r in usable.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(vector_col).limit(1).collect()]
    size = len(first[0]) if first else 0
    if not size or size % parts:
        return np.zeros((parts, 0, 0), np.int64)
    alike = usable.where(F.size(vector_col) == size)
    start = alike.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(vector_col).limit(entries).collect()
    books = scaled_parts(np.array([r[0] for r in start]), parts, scale).swapaxes(0, 1)
    width = size // parts
    places = [f"place_{i}" for i in range(width)]

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            n, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for cut in _cut(batches, parts, size, scale):
                for p in range(parts):
                    entry, _ = nearest_entries(cut[:, p], books[p])
                    n[p] += np.bincount(entry, minlength=len(books[p]))
                    np.add.at(total[p], entry, cut[:, p])
            part, entry = np.nonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(n[part, entry]), *(pa.array(total[part, entry, i]) for i in range(width))],
                ["part", "entry", "n", *places])

        schema = "part long, entry long, n long, " + ", ".join(f"{c} long" for c in places)
        moved = alike.select(vector_col).mapInArrow(sums, schema).groupBy("part", "entry").agg(
            F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in places]).toPandas()
        books = books.copy()
        books[moved["part"], moved["entry"]] = moved[places].to_numpy(np.int64) // moved["n"].to_numpy(np.int64)[:, None]
    return books


def _cut(batches: Iterator[pa.RecordBatch], parts: int, size: int, scale: int) -> Iterator[np.ndarray]:
    """The scaled parts of a task's vectors, some thousand vectors at a time."""
    for batch in batches:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        for at in range(0, len(values), BATCH):
            yield scaled_parts(values[at: at + BATCH], parts, scale)


def encode_vectors(rows: DataFrame, books: np.ndarray, vector_col: str = "embedding", code_col: str = "code", error_col: str = "error",
                   scale: int = SCALE) -> DataFrame:
    """``rows`` with ``code_col``, a byte per part, and ``error_col``, the squared distance between vector and code.

    Distances are between scaled vectors. Both are NULL for a vector that is
    not usable or not as long as the codebooks. Columns with these names are
    replaced.
    """
    parts, size = len(books), books.shape[0] * books.shape[2]

    @F.pandas_udf("struct<code:binary,error:long>")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        fits = vectors.map(lambda v: v is not None and 0 < len(v) == size).to_numpy(bool)
        codes, errors = np.full(len(vectors), None, object), pd.array([None] * len(vectors), "Int64")
        if fits.any():
            cut = scaled_parts(np.stack(vectors[fits].to_numpy()), parts, scale)
            found = [nearest_entries(cut[:, p], books[p]) for p in range(parts)]
            codes[fits] = [row.tobytes() for row in np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)]
            errors[fits] = sum(distance for _, distance in found)
        return pd.DataFrame({"code": codes, "error": errors})

    clean = F.when(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.col(vector_col))
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in (code_col, error_col)]
    return rows.select(*kept, encode(clean).alias("__coded")).select(
        *kept, F.col("__coded.code").alias(code_col), F.col("__coded.error").alias(error_col))


def decode_vectors(rows: DataFrame, books: np.ndarray, code_col: str = "code", vector_col: str = "decoded", scale: int = SCALE) -> DataFrame:
    """``rows`` with ``vector_col``, the vector that each code stands for; NULL for a NULL code."""

    @F.pandas_udf("array<float>")
    def decode(codes: pd.Series) -> pd.Series:
        places = np.arange(len(books))
        return codes.map(lambda c: None if c is None else (books[places, np.frombuffer(c, np.uint8)] + 0.5).ravel() / scale)

    return rows.withColumn(vector_col, decode(F.col(code_col)))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal text joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, and the errors of all embeddings with the same label."""
    rows = usable_rows(read_table(spark, data_dir, "embeddings"))
    books = fit_codebooks(rows)
    coded = store(encode_vectors(rows, books).where("code IS NOT NULL").select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = store(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
