"""Rearranged texts against plain slicing, and exact round trips, on made-up texts."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.llm import fill_in_middle as fim

TEXTS = [None, "", "\n", "\n\n\n", "one", "one\n", "one\ntwo", "naïve 中文 😀\nb\r\n\nlast", "holds <S> itself\nyes", "<\n<P\n>\nM>\n<S", "x" * 100_000,
         "".join(f"line {i} é\n" for i in range(20_000))]


def _expected(name, text):
    """Number of lines, form, and the three pieces, by plain slicing."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{name}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    pieces = ["".join(x) for x in (lines[:a], lines[a:b], lines[b:])]
    plain = not text or re.search("<[PSM]>", text)
    return len(lines), "plain" if plain else "spm" if h[3] % 100 < 50 else "psm", pieces


def test_texts_are_cut_at_drawn_lines_and_restored(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 4)] + [(0, TEXTS[7], "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")
    done = fim.fill_in_middle(docs).select("doc_id", "text", "fim.*").withColumn("restored", fim.restored_text(F.col("form"), F.col("output"))).collect()
    assert len(done) == len(rows) and {r["form"] for r in done} == {"plain", "psm", "spm"}
    for r in done:
        n, form, (prefix, middle, suffix) = _expected(r["doc_id"], r["text"])
        assert (r["n_units"], r["form"], r["restored"]) == (n, form, r["text"] or "")
        if form == "plain":
            assert r["output"] == (r["text"] or "") and r["prefix_chars"] is None and r["middle_chars"] is None
        else:
            assert (r["prefix_chars"], r["middle_chars"]) == (len(prefix), len(middle))
            assert r["output"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab\n", max_size=4), max_size=3000))
def test_skip_list_finds_every_rank(pieces):
    text = "".join(pieces)
    units = re.findall(fim.LINES, text)
    found = fim.SkipList(text, re.compile(fim.LINES))
    at = [0]
    for u in units:
        at.append(at[-1] + len(u))
    assert found.n_units == len(units) and [found.place(i) for i in range(len(units) + 1)] == at


def test_other_units_shares_and_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, "e f  ")], "doc_id long, text string")
    words = fim.fill_in_middle(docs, unit=r"\s*\S+", marks=("[p]", "[s]", "[m]"))
    texts = words.select("text", "fim.*", fim.restored_text(F.col("fim.form"), F.col("fim.output"), ("[p]", "[s]", "[m]")).alias("restored")).collect()
    assert all(r["text"] == r["restored"] for r in texts) and sorted(r["n_units"] for r in texts) == [2, 4, 4]
    assert len({r["output"] for r in texts}) == 2
    assert {r["fim"]["form"] for r in fim.fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert fim.fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("marks", [("", "b", "c"), ("a", "a", "c"), ("aba", "c", "d"), ("ab", "bc", "d"), ("abc", "b", "d")])
def test_ambiguous_marks_are_refused(marks):
    with pytest.raises(ValueError):
        fim.check_marks(marks)
