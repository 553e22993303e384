"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two of its unit borders (lines by default) into prefix,
middle and suffix, and written with a mark before each, the middle last. Both
cuts are drawn as ranks among the units; an indexable skip list turns a rank
into a place in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise
from struct import unpack_from
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import read_table

LINES = r"[^\n]*\n|[^\n]+"
# Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 7
# Nodes of a lane that one node of the lane above spans.
STRIDE = 32
FIM = "struct<n_units:long,form:string,prefix_chars:long,middle_chars:long,output:string>"


class Node(NamedTuple):
    """A stretch of the text: how many units and code points it spans."""

    units: int
    chars: int


class SkipList:
    """Units of a text under express lanes, to find the place where a unit of a given rank starts."""

    def __init__(self, text: str, unit: re.Pattern) -> None:
        ends = [0, *(m.end() for m in unit.finditer(text))]
        self.lanes = [[Node(1, b - a) for a, b in pairwise(ends)]]
        while len(below := self.lanes[-1]) > STRIDE:
            spans = (below[i: i + STRIDE] for i in range(0, len(below), STRIDE))
            self.lanes.append([Node(sum(n.units for n in s), sum(n.chars for n in s)) for s in spans])
        self.n_units = len(ends) - 1

    def place(self, rank: int) -> int:
        """Code points before unit ``rank``, counted from 0; the number of units gives the end of the last."""
        at = chars = 0
        for lane in reversed(self.lanes):
            at *= STRIDE
            while at < len(lane) and lane[at].units <= rank:
                rank -= lane[at].units
                chars += lane[at].chars
                at += 1
        return chars


def check_marks(marks: tuple[str, str, str]) -> None:
    """Refuse marks that could be misread where one meets text: empty ones, and any that overlap or hold each other."""
    overlap = any(a.endswith(b[:k]) for a in marks for b in marks for k in range(1, min(len(a), len(b))))
    if overlap or any(a in b for i, a in enumerate(marks) for j, b in enumerate(marks) if i != j):
        raise ValueError(f"marks must not be empty, overlap or contain each other: {marks}")


def rearrange(text: str, name: str, unit: re.Pattern, marks: tuple[str, str, str] = MARKS, percent: int = 100,
              spm_percent: int = 50, seed: int = SEED) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and output of one text; ``name`` and ``seed`` decide all draws."""
    units = SkipList(text, unit)
    draws = unpack_from(">4I", sha256(f"{seed}:{name}".encode()).digest())
    if not text or any(m in text for m in marks) or draws[2] % 100 >= percent:
        return units.n_units, "plain", None, None, text
    first, second = sorted(units.place(d % (units.n_units + 1)) for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = marks
    if draws[3] % 100 < spm_percent:
        return units.n_units, "spm", first, second - first, s + suffix + p + prefix + m + middle
    return units.n_units, "psm", first, second - first, p + prefix + s + suffix + m + middle


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fim_col: str = "fim", unit: str = LINES,
                   marks: tuple[str, str, str] = MARKS, percent: int = 100, spm_percent: int = 50, seed: int = SEED) -> DataFrame:
    """``docs`` with ``fim_col``: each whole text rearranged to train filling in its middle.

    The column holds ``n_units``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points) and ``output``. Form ``psm`` writes prefix,
    suffix and middle, each behind its mark, and ``spm`` writes the suffix
    first; ``spm_percent`` of the texts take it. ``plain`` texts stay as they
    are, without lengths: empty ones, those that hold a mark, and all but
    ``percent`` of the others. ``unit`` matches the units, which cuts never
    split; text behind the last match belongs to the suffix.

    A NULL text counts as empty. Draws depend on the id alone, so repeated
    rows are treated alike; a NULL id draws like an empty one. Other columns
    stay, but for one named ``fim_col``, which is replaced.
    """
    check_marks(marks)
    names = ("n_units", "form", "prefix_chars", "middle_chars", "output")

    @F.pandas_udf(FIM)
    def arranged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pattern = re.compile(unit)
        for ids, texts in batches:
            rows = [rearrange(t, i, pattern, marks, percent, spm_percent, seed) for i, t in zip(ids, texts)]
            yield pd.DataFrame(rows, columns=names).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(fim_col, arranged(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(text_col, F.lit(""))))


def restored_text(form: Column, output: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output was made of."""
    p, s, m = map(F.lit, marks)
    first, second = F.lit(1), F.lit(2)
    head, middle = F.split_part(output, m, first), F.split_part(output, m, second)
    psm = F.concat(F.split_part(F.split_part(head, s, first), p, second), middle, F.split_part(head, s, second))
    spm = F.concat(F.split_part(head, p, second), middle, F.split_part(F.split_part(head, p, first), s, second))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def document_fim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, and digests of its output and of the text restored from it."""
    docs = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    restored = restored_text(F.col("form"), F.col("output"))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
