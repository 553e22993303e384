"""Language-model scores of texts by context-tree weighting, beside a plain word-frequency score.

A text is a sequence of bytes, and a byte is eight binary decisions. For each
decision a tree of contexts keeps how often either way was taken after the
last 0 to ``DEPTH`` bytes. Every node estimates the next decision from its own
counts (Krichevsky-Trofimov), and the estimates of all depths are mixed by how
well each depth explains the training text.

The tree has a node for every context that occurs, so it grows with the corpus
and no machine holds all of it. It is split by the last two bytes: each such
subtree is counted and mixed by one task, and the few nodes above them are
mixed from the subtrees' sums. Texts are scored in parts of some megabytes,
which get the values of just the contexts they hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.llm.storage import store
from refinery.session import read_table

# Context bytes; a context and the byte after it fit a signed 64-bit integer up to 6.
DEPTH = 5
# Context bytes that name a subtree.
SUBTREE = 2
# Words whose counts every task holds; the others meet their counts in a join.
FREQUENT_WORDS = 150_000
# Distinct words a task gathers before it passes their counts on, and bytes it scores at a time.
GATHERED_WORDS = 500_000
CHUNK_BYTES = 1_000_000
# Bytes of text that get their contexts' values together.
PART_BYTES = 56_000_000
# Cells a task gathers before it adds up equal ones.
GATHERED_CELLS = 4_000_000
# The part number of training text.
TRAINING = -1
CELLS = "part long, tree int, cells array<long>, n array<long>"

_PAD = bytes(DEPTH)


def _words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as bytes, in lists of about ``CHUNK_BYTES``."""
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode())
        size += len(part[-1])
        if size >= CHUNK_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte's cell (its context, the nearest byte first, then itself), the texts' starts, and which bytes are padding."""
    joined = np.frombuffer(b"".join(_PAD + t for t in texts), np.uint8).astype(np.int64)
    starts = np.cumsum([0] + [len(t) + DEPTH for t in texts[:-1]])
    padding = (starts[:, None] + np.arange(DEPTH)).ravel()
    cells = joined.copy()
    for back in range(1, DEPTH + 1):
        cells[back:] |= joined[:-back] << (8 * (DEPTH + 1 - back))
    return cells, starts, padding


def _added_up(counts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells in order and the sums of their counts."""
    parts, size, least = [], 0, GATHERED_CELLS

    def merged() -> tuple[np.ndarray, np.ndarray]:
        cells, n = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        return cells[first], np.add.reduceat(n[order], first)

    for part in counts:
        if len(part[0]):
            parts.append(part)
            size += len(part[0])
        if size >= least:
            parts = [merged()]
            size = len(parts[0][0])
            least = GATHERED_CELLS + 2 * size
    return merged() if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive x, by Stirling's series from x + 8 down."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _own(counts: np.ndarray) -> np.ndarray:
    """Log probability that nodes give their own decisions, from the counts of both outcomes."""
    return _log_gamma(counts[0] + 0.5) + _log_gamma(counts[1] + 0.5) - _log_gamma(counts[0] + counts[1] + 1.0) - np.log(np.pi)


def _estimate(counts: np.ndarray, shorter: np.ndarray | float) -> np.ndarray:
    """Chance of a 1; a context never seen estimates as the one that is a byte shorter."""
    total = counts[0] + counts[1]
    return np.where(total > 0, (counts[1] + 0.5) / (total + 1), shorter)


class Level(NamedTuple):
    """Nodes of one depth: where each one's children start, and its counts, own and weighted log probability."""

    first: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    weighted: np.ndarray


def _levels(cells: np.ndarray, n: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, list[Level]]:
    """A subtree's nodes for one bit of the byte: the cells' order, the roots' decisions, and the levels, deepest first.

    A decision is a 1 followed by the leading bits that were chosen before it.
    """
    nodes = (cells & 255) >> (8 - bit) << (8 * DEPTH) | cells >> 8
    order = np.argsort(nodes, kind="stable")
    nodes, one = nodes[order], (cells[order] >> (7 - bit)) & 1
    counts = np.stack([n[order] * (1 - one), n[order] * one])
    firsts, sums = [], []
    for _ in range(DEPTH - SUBTREE + 1):
        firsts.append(np.flatnonzero(np.diff(nodes, prepend=-1)))
        counts = np.add.reduceat(counts, firsts[-1], axis=1)
        sums.append(counts)
        roots = nodes[firsts[-1]]
        nodes = roots >> 8
    own = np.split(_own(np.concatenate(sums, axis=1)), np.cumsum([c.shape[1] for c in sums[:-1]]))
    levels = [Level(firsts[0], sums[0], own[0], own[0])]
    for first, c, o in zip(firsts[1:], sums[1:], own[1:]):
        levels.append(Level(first, c, o, np.logaddexp(o, np.add.reduceat(levels[-1].weighted, first)) - np.log(2)))
    return order, (roots >> (8 * SUBTREE)) + (1 << bit), levels


def _mixed_top(zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """What the depths above the subtrees add to a chance, the share they leave, and their last estimate.

    All arrays are by last byte and decision; the arguments are the subtrees' sums.
    """
    last = np.stack([zeros, ones])
    every = last.sum(axis=1, keepdims=True)
    own = _own(last), _own(every)
    below = np.logaddexp(own[0], weighted) - np.log(2)
    whole = np.logaddexp(own[1], below.sum(axis=0, keepdims=True)) - np.log(2)
    shares = np.exp(own[0] - np.log(2) - below), np.exp(own[1] - np.log(2) - whole)
    shortest = _estimate(every, 0.5)
    estimate = _estimate(last, shortest)
    return np.stack([shares[1] * shortest + (1 - shares[1]) * shares[0] * estimate, (1 - shares[1]) * (1 - shares[0]), estimate])


def _cell_logs(cells: np.ndarray, n: np.ndarray, top: np.ndarray) -> np.ndarray:
    """log10 probability of each cell's byte in its context, for all cells of one subtree."""
    logs = np.zeros(len(cells))
    last = int(cells[0]) >> (8 * DEPTH)
    for bit in range(8):
        order, decisions, levels = _levels(cells, n, bit)
        chance, left, estimate = top[:, last, decisions]
        for depth in range(len(levels) - 1, -1, -1):
            level = levels[depth]
            estimate = _estimate(level.counts, estimate)
            share = np.exp(level.own - np.log(2) - level.weighted) if depth else 1.0
            chance, left = chance + left * share * estimate, left * (1 - share)
            children = np.diff(level.first, append=len(levels[depth - 1].first) if depth else len(cells))
            chance, left, estimate = (np.repeat(x, children) for x in (chance, left, estimate))
        logs[order] += np.log10(np.where((cells[order] >> (7 - bit)) & 1, chance, 1 - chance))
    return logs


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _list_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Part, subtree, cells and counts of each row."""
    for batch in batches:
        parts, trees = batch.column("part").to_pylist(), batch.column("tree").to_pylist()
        (cells, at), (n, at_n) = ((c.values.to_numpy(), c.offsets.to_pylist()) for c in (batch.column("cells"), batch.column("n")))
        for i, (part, tree) in enumerate(zip(parts, trees)):
            yield part, tree, cells[at[i]: at[i + 1]], n[at_n[i]: at_n[i + 1]]


def text_cells(texts: DataFrame) -> DataFrame:
    """Per ``part`` and subtree: the distinct ``cells`` of the texts, in order, and how often each occurs (``n``).

    ``texts`` has ``part`` and ``text``. A part may have several rows for a subtree.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = ((part, [t for _, t in rows]) for batch in batches
                for part, rows in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), key=lambda r: r[0]))
        for part, same in groupby(runs, key=lambda r: r[0]):
            cells, n = _added_up(np.unique(np.delete(at, padding), return_counts=True) for _, run in same
                                 for at, _, padding in map(_cells, _chunks(run)))
            trees = cells >> (8 * (DEPTH + 1 - SUBTREE))
            first = np.flatnonzero(np.diff(trees, prepend=-1))
            ends = np.append(first, len(cells))
            for i in range(0, len(first), 1000):
                some = ends[i: i + 1001]
                inside = slice(some[0], some[-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(some) - 1, part, np.int64)), pa.array(trees[some[:-1]].astype(np.int32)),
                    _lists(some - some[0], cells[inside]), _lists(some - some[0], n[inside])], ["part", "tree", "cells", "n"])

    return texts.select("part", "text").mapInArrow(gather, CELLS)


def cell_values(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per row of ``wanted``: its ``part``, ``tree``, ``cells``, and log10 probabilities ``logs`` by the tree of ``training``.

    Both are results of ``text_cells``; the counts of ``wanted`` do not matter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, rows in groupby(_list_rows(batches), key=lambda r: r[1]):
            cells, n = _added_up((c, k if part == TRAINING else np.zeros(len(c), np.int64)) for part, _, c, k in rows)
            found = [_levels(cells, n, bit)[1:] for bit in range(8)]
            roots = [np.concatenate(x) for x in zip(*((d, v[-1].counts[0], v[-1].counts[1], v[-1].weighted) for d, v in found))]
            whole = np.array([0, len(cells)]), np.array([0, len(roots[0])])
            yield pa.RecordBatch.from_arrays(
                [pa.array([TRAINING], pa.int64()), pa.array([tree], pa.int32()), _lists(whole[0], cells), _lists(whole[0], n),
                 *(_lists(whole[1], r) for r in roots)], ["part", "tree", "cells", "n", "decision", "zeros", "ones", "weighted"])

    names = ["decision", "zeros", "ones", "weighted"]
    counted = store(training.unionByName(wanted).repartition("tree").sortWithinPartitions("tree").mapInArrow(
        count, f"{CELLS}, decision array<long>, zeros array<long>, ones array<long>, weighted array<double>"), "context-tree")
    roots = counted.select(F.shiftright("tree", 8 * (SUBTREE - 1)).alias("last"), F.explode(F.arrays_zip(*names)).alias("root")).groupBy(
        "last", "root.decision").agg(*[F.sum(f"root.{c}").alias(c) for c in names[1:]]).toPandas()
    sums = np.zeros((3, 256, 256))
    sums[:, roots["last"], roots["decision"]] = roots[names[1:]].to_numpy(np.float64).T
    top = training.sparkSession.sparkContext.broadcast(_mixed_top(*sums))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tree, cells, n in _list_rows(batches):
            if part == TRAINING:
                # The subtree comes before the rows that ask for its cells.
                known, logs = cells, _cell_logs(cells, n, top.value).astype(np.float32)
                continue
            whole = np.array([0, len(cells)])
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([tree], pa.int32()), _lists(whole, cells),
                                              _lists(whole, logs[np.searchsorted(known, cells)])], ["part", "tree", "cells", "logs"])

    both = counted.select("part", "tree", "cells", "n").unionByName(wanted)
    return both.repartition("tree").sortWithinPartitions("tree", "part").mapInArrow(answer, "part long, tree int, cells array<long>, logs array<float>")


class CellTable:
    """Values by cell, given in order. Most are found by a hash of the cell, the others by binary search."""

    def __init__(self, cells: np.ndarray, logs: np.ndarray) -> None:
        self.cells, self.logs = cells, logs
        self.slots = np.zeros(1 << 22, np.int32)
        self.slots[self._slot(self.cells)] = np.arange(len(cells))

    @staticmethod
    def _slot(cells: np.ndarray) -> np.ndarray:
        return (cells.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def find(self, cells: np.ndarray) -> np.ndarray:
        """The values of cells; those of cells not in the table mean nothing."""
        at = self.slots[self._slot(cells)]
        others = np.flatnonzero(self.cells[at] != cells)
        at[others] = np.minimum(np.searchsorted(self.cells, cells[others]), len(self.cells) - 1)
        return self.logs[at]


def corpus_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences ``n`` of every ``word``; the empty word ends each text."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()

        def passed_on() -> Iterator[pa.RecordBatch]:
            for some in batched(words.items(), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w, _ in some], pa.string()), pa.array([n for _, n in some])], ["word", "n"])

        for batch in batches:
            for texts in _chunks(batch.column(0).to_pylist()):
                for text in texts:
                    words.update(_words(text))
                words[b""] += len(texts)
                if len(words) >= GATHERED_WORDS:
                    yield from passed_on()
                    words.clear()
        yield from passed_on()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(gather, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Number the texts of a task by how many bytes stand before their ends."""
    total = 0
    for some in sizes:
        ends = total + some.cumsum()
        total = int(ends.iloc[-1]) if len(ends) else total
        yield ends // PART_BYTES


def score_texts(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with language-model scores of each row's whole text, by models of ``training``'s texts.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word frequencies), ``score`` (log10 probability by the context tree) and
    ``bits_per_byte`` (the tree's code length; NULL for an empty text). A NULL
    text counts as empty. Repeated rows are scored alike, and an empty table
    gives an empty result. Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    words = store(corpus_words(training, text_col), "corpus-words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, n_distinct = totals
    scale = float(np.log10(n_train + 0.5 * (n_distinct + 1)))
    # Words are frequent down to a magnitude that at most FREQUENT_WORDS words reach.
    magnitude = F.floor(F.log2("n") * 8)
    sizes = {r["magnitude"]: r["count"] for r in words.groupBy(magnitude.alias("magnitude")).count().collect()}
    room, least = FREQUENT_WORDS, max(sizes, default=0) + 1
    for m in sorted(sizes, reverse=True):
        room -= sizes[m]
        if room < 0:
            break
        least = m
    frequent = words.where(magnitude >= least).toPandas()
    known = spark.sparkContext.broadcast(dict(zip((w.encode() for w in frequent["word"]), np.log10(frequent["n"] + 0.5).tolist())))

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    kept = [c for c in docs.columns if c not in added and c != text_col]
    # A part's number must not change between asking for values and using them, so it is stored.
    part = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.pandas_udf(_parts, "long")(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
    texts = store(docs.select(F.struct(*kept).alias("kept") if kept else F.lit(None).cast("string").alias("kept"),
                              F.coalesce(text_col, F.lit("")).alias("text"), part.alias("part")), "texts-in-parts", "zstd")
    # The texts ask for values only, so how often a cell occurs in them stays behind.
    wanted = store(text_cells(texts).withColumn("n", F.array().cast("array<long>")), "wanted-cells", "zstd")
    values = cell_values(text_cells(training.select(F.lit(TRAINING).cast("long").alias("part"), F.col(text_col).alias("text"))), wanted)
    numbers = ["score", "n_bytes", "n_tokens", "n_frequent", "frequent", "rare"]
    kinds = [pa.float64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string())]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, table, found_values, now = known.value, None, [], None
        for batch in batches:
            at = 0
            for (part, is_text), run in groupby(zip(batch.column("part").to_pylist(), batch.column("text").is_valid().to_pylist())):
                rows = batch.slice(at, sum(1 for _ in run))
                at += len(rows)
                if part != now:
                    now, table, found_values = part, None, []
                if not is_text:
                    found_values.append([rows.column(c).flatten().to_numpy() for c in ("cells", "logs")])
                    continue
                if table is None and found_values:
                    # Subtrees come in order, and so do the cells within each.
                    table, found_values = CellTable(*map(np.concatenate, zip(*found_values))), []
                out = []
                for texts in _chunks(rows.column("text").to_pylist()):
                    cells, starts, padding = _cells(texts)
                    # Without a table, all texts of the part are empty.
                    steps = table.find(cells).astype(np.float64) if table else np.zeros(len(cells))
                    steps[padding] = 0
                    for text, score in zip(texts, np.add.reduceat(steps, starts).tolist()):
                        tokens = [*_words(text), b""]
                        found = [logs[w] for w in tokens if w in logs]
                        rare = [w.decode() for w in tokens if w not in logs] if len(found) < len(tokens) else []
                        out.append((score, len(text), len(tokens), len(found), float(sum(found)), rare))
                yield pa.RecordBatch.from_arrays([rows.column("kept"), *(pa.array(x, kind) for x, kind in zip(zip(*out), kinds))], ["kept", *numbers])

    schema = StructType([texts.schema["kept"], *StructType.fromDDL(
        "score double, n_bytes long, n_tokens long, n_frequent long, frequent double, rare array<string>")])
    together = texts.unionByName(values, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("text").isNotNull(), "tree")
    rows = store(together.mapInArrow(scored, schema).withColumn("id", F.monotonically_increasing_id()), "scored-texts")
    others = words.where(magnitude < least)
    rare = rows.select("id", F.explode("rare").alias("word")).join(others, "word", "left").groupBy("id").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"))
    whole = rows.drop("rare").join(rare, "id", "left")
    base = F.col("frequent") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * scale
    return whole.select(
        *[F.col(f"kept.`{c}`").alias(c) for c in kept], "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score", (-F.col("score") * float(np.log2(10)) / F.nullif("n_bytes", F.lit(0))).alias("bits_per_byte"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: one id in five, by its CRC-32. A NULL id is not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, by models that have not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
