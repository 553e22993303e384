"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. It is embedded as its per-segment bit counts: 32
segments of two bits, each counting 0, 1 or 2. The Manhattan distance between
two such count vectors never exceeds the number of differing bits, so a range
join of radius ``max_bits`` over the count vectors finds every pair that can
link, and an exact comparison of the bits settles each one.

The range join runs over a grid. The 32 counts form eight blocks of four, and
a radius of ``max_bits`` can change the counts of at most ``max_bits`` blocks.
Two fingerprints within the radius therefore agree on all counts of some
``8 - max_bits`` blocks, and each such choice of blocks is one grid whose
cells are the combinations of counts. Fingerprints that share a cell are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import store
from refinery.operators.components import connected_components
from refinery.session import read_table

BLOCKS = 8
SHINGLE_WORDS = 4
MAX_BITS = 4


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, unsigned.

    Words are runs of anything but ASCII whitespace, with A-Z lower-cased. A
    bit is set if it is set in over half the hashes of the text's shingles,
    repeats included. A text of fewer words is one shingle; a text without
    words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[shingle_words - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at: at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col), fingerprint(F.col(text_col)).alias("fingerprint"))


def _segment_counts(bits: Column) -> Column:
    """The bit counts of all 32 segments, each in the two bits of its segment."""
    even = F.lit(0x5555555555555555)
    first, second = bits.bitwiseAND(even), F.shiftrightunsigned(bits, 1).bitwiseAND(even)
    return first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))


def _grids(max_bits: int) -> Column:
    """One mask per grid: the blocks whose counts name a cell."""
    chosen = combinations(range(BLOCKS), BLOCKS - max_bits)
    masks = np.array([sum(0xFF << 8 * i for i in blocks) for blocks in chosen], np.uint64)
    return F.array(*[F.lit(int(m)) for m in masks.view(np.int64)]).cast("array<long>")


def _links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs within ``max_bits`` would connect.

    A search from each value visits only values not reached before, so a
    dense group costs about one comparison a member and gives one link a
    member instead of one a pair.
    """
    links, rest = [], values
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count((rest ^ frontier.pop()).view(np.uint64)) <= max_bits
            if near.any():
                found = rest[near]
                rest = rest[~near]
                links.extend((int(root), int(x)) for x in found)
                frontier.extend(found)
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = 20_000) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has one row per ``fingerprint``. Not every pair is listed:
    within a cell the links form trees, which connect the same groups. A cell
    of more than ``cell_rows`` members is dealt into parts, and every two
    parts meet in a task of their own, so no task holds more than two parts.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")

    @F.pandas_udf("array<struct<u:long,v:long>>")
    def linked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for cells in batches:
            yield pd.Series([[{"u": u, "v": v} for u, v in _links(np.asarray(c, np.int64), max_bits)] for c in cells])

    counts = distinct.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
    cells = counts.select("fingerprint", "counts", F.explode(_grids(max_bits)).alias("grid")).select(
        "grid", F.col("counts").bitwiseAND(F.col("grid")).alias("cell"), "fingerprint")
    by_cell = Window.partitionBy("grid", "cell")
    members = cells.select(
        "grid", "cell", "fingerprint", F.count("*").over(by_cell).alias("n"),
        F.row_number().over(by_cell.orderBy("fingerprint")).alias("at")).where("n > 1")
    part = F.floor((F.col("at") - 1) / cell_rows).cast("int")
    parts = F.ceil(F.col("n") / cell_rows).cast("int")
    # Part i of p meets every other part: tasks are named by the smaller and the larger part.
    meetings = F.when(parts == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), parts - 1), lambda o: o != part),
                    lambda o: F.struct(F.least(o, part).alias("i"), F.greatest(o, part).alias("j"))))
    groups = (members.select("grid", "cell", "fingerprint", F.explode(meetings).alias("m"))
              .groupBy("grid", "cell", "m").agg(F.collect_list("fingerprint").alias("members")))
    return groups.select(F.explode(linked("members")).alias("e")).select("e.u", "e.v").distinct()


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` with ``root``, one fingerprint that names each group of linked ones."""
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits, and
    ``component_id`` is the smallest id reachable over links, the row's own
    included. Rows with a NULL id take part but never name a component (a
    component of such rows only has a NULL ``component_id``). Repeated rows
    give repeated results, and texts that are NULL or hold no word share
    fingerprint 0. An empty table gives an empty result. Other columns are
    ignored.
    """
    prints = store(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                "id", "text", shingle_words), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    rooted = _rooted(distinct, max_bits)
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, the one with the smallest id, all columns kept."""
    rows = fingerprints(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("at"),
                                    F.col(text_col).alias("text")).withColumn("id", F.struct("document", "at")), "id", "text", shingle_words)
    rows = store(rows.select("id.document", "id.at", "fingerprint"), "fingerprinted-documents")
    rooted = _rooted(store(rows.select("fingerprint").distinct(), "distinct-fingerprints"), max_bits)
    own = F.col(f"document.{id_col}")
    first = F.min(F.struct(own.isNull(), own.alias("id"), "at"))
    # Copies of one text are reduced to their first inside each task, before the groups meet.
    firsts = rows.groupBy("fingerprint").agg(first.alias("first"))
    kept = firsts.join(rooted, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.at"), "at", "left_semi").select("document.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_components(read_table(spark, data_dir, "documents"))
