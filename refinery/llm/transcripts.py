"""Recover the turns of raw chat transcripts and render them in one canonical form.

A transcript is a sequence of lines. A hidden Markov model sees a few features
of each line - a speaker marker such as ``Human:`` or ``### Response:``, an
empty line before it, a closing question mark, its length - and its hidden
states say whose line it is and whether it starts a turn. The Viterbi path
gives the roles, also where a marker is missing or is ordinary text. The
model's probabilities are counted from transcripts whose roles are known.
Speaker markers, which grow with the corpus, stay in a table; each transcript
meets only its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.storage import store

ROLES = ("system", "user", "assistant")
# A role's first line of a turn, and its further lines.
STATES = tuple(product(ROLES, (True, False)))
TURNS = "array<struct<role:string,text:string>>"

# Up to three words between optional decoration and a colon or a closing bracket.
_MARKER = re.compile(r"[ \t]*[#*\[<(]*[ \t]*([^\W\d_]+(?: [^\W\d_]+){0,2})[ \t]*(?:[\])>*]+[ \t]*:?|:\**)[ \t]*")


class Line(NamedTuple):
    """A non-empty line: its text, the text without a marker, the marker's words, its features, and the blank lines before it."""

    text: str
    body: str
    marker: str
    features: tuple[str, ...]
    blank: tuple[str, ...] = ()


def read_lines(transcript: str | None) -> list[Line]:
    """The non-empty lines of a transcript."""
    lines, gap, blank = [], True, []
    for text in (transcript or "").split("\n"):
        if not text.strip():
            gap = True
            blank.append(text)
            continue
        marker = _MARKER.match(text)
        name = marker[1].lower() if marker else ""
        features = (f"gap={gap}", f"question={text.rstrip().endswith('?')}", f"length={len(text).bit_length()}")
        lines.append(Line(text, text[marker.end():] if marker else text, name, features, tuple(blank)))
        gap, blank = False, []
    return lines


class LineModel(NamedTuple):
    """Log probabilities: of states after a state (or at the start, None), and of features in a state.

    Those of markers that name a speaker are passed in as ``speakers``: six
    for each marker, one per state.
    """

    steps: dict[tuple[int | None, int], float]
    features: dict[tuple[int, str], float]
    unseen: dict[tuple[int, str], float]
    unmarked: list[float]
    other_marker: list[float]

    def path(self, lines: list[Line], speakers: dict[str, list[float]]) -> list[int]:
        """The likeliest states of all lines together."""
        best: list[float] = []
        came: list[list[int]] = []
        for line in lines:
            marked = speakers.get(line.marker, self.other_marker) if line.marker else self.unmarked
            seen = [marked[s] + sum(self.features.get((s, f), self.unseen[s, f.partition("=")[0]]) for f in line.features)
                    for s in range(len(STATES))]
            if not best:
                best = [self.steps[None, s] + seen[s] for s in range(len(STATES))]
                continue
            back = [max(range(len(STATES)), key=lambda p: best[p] + self.steps[p, s]) for s in range(len(STATES))]
            best = [best[p] + self.steps[p, s] + seen[s] for s, p in enumerate(back)]
            came.append(back)
        path = [max(range(len(STATES)), key=best.__getitem__)] if lines else []
        for back in reversed(came):
            path.append(back[path[-1]])
        return path[::-1]

    def turns(self, transcript: str | None, speakers: dict[str, list[float]]) -> list[tuple[str, str]]:
        """Role and text of each turn, speaker markers removed."""
        turns: list[tuple[str, list[str]]] = []
        lines = read_lines(transcript)
        for line, state in zip(lines, self.path(lines, speakers)):
            role, starts = STATES[state]
            if starts or not turns or turns[-1][0] != role:
                marked = line.marker in speakers
                turns.append((role, [line.body] if marked and line.body.strip() else [] if marked else [line.text]))
            else:
                # Blank lines inside a turn are paragraphs; those around it are not its text.
                turns[-1][1].extend([*line.blank, line.text] if turns[-1][1] else [line.text])
        return [(role, "\n".join(text)) for role, text in turns]


class TranscriptModel(NamedTuple):
    """The model of lines, and a table of every ``marker`` that names a speaker with its log probability in each state."""

    lines: LineModel
    speakers: DataFrame


def train_transcripts(known: DataFrame, turns_col: str = "turns", transcript_col: str = "transcript", smoothing: float = 0.1) -> TranscriptModel:
    """Count a model from transcripts whose turns are known.

    ``turns_col`` holds, per transcript, the role of each non-empty line and
    whether it starts a turn (an array of ``role`` and ``starts``). Rows
    whose lists are NULL or do not match their lines are left out. Every
    marker that occurs more than once and mostly starts turns is kept; the
    others are counted together.
    """

    @F.pandas_udf("array<string>")
    def events(transcripts: pd.Series, turns: pd.Series) -> pd.Series:
        out = []
        for text, labels in zip(transcripts, turns):
            lines, before, found = read_lines(text), None, []
            if labels is not None and len(labels) == len(lines):
                for line, label in zip(lines, labels):
                    state = STATES.index((label["role"], bool(label["starts"])))
                    found += [f"{before}>{state}", *(f"{state} {f}" for f in (f"marker={line.marker}", *line.features))]
                    before = state
            out.append(found)
        return pd.Series(out, dtype=object)

    states = range(len(STATES))
    counted = store(known.select(F.explode(events(transcript_col, turns_col)).alias("event")).groupBy("event").count(), "line-events")
    marker = F.regexp_extract("event", "^[0-9]+ marker=(.+)$", 1)
    # Counts of each marker by state, NULL where it never stood.
    named = counted.where(marker != "").groupBy(marker.alias("marker")).agg(
        *[F.sum(F.when(F.col("event").startswith(f"{s} "), F.col("count"))).alias(f"n{s}") for s in states])

    def total(starts: bool) -> Column:
        return sum((F.coalesce(f"n{s}", F.lit(0)) for s in states if STATES[s][1] == starts), F.lit(0))

    # A marker names a speaker if it mostly stands where turns start.
    named = store(named.withColumn("speaker", (total(True) > total(False)) & (total(True) + total(False) > 1)), "markers")
    own, other = F.col("speaker"), ~F.col("speaker")
    sums = named.agg(*[F.coalesce(x, F.lit(0)).alias(f"{name}{s}") for s in states for name, x in (
        ("own", F.sum(F.when(own, F.col(f"n{s}")))), ("kinds", F.count(F.when(own, F.col(f"n{s}")))),
        ("others", F.sum(F.when(other, F.col(f"n{s}")))))]).first()
    # What is left is few, whatever the corpus: steps between states, and short lists of features.
    counts = {r["event"]: r["count"] for r in counted.where(marker == "").collect()}
    steps, features, unseen = {}, {}, {}
    for before in (None, *states):
        n = [counts.get(f"{before}>{s}", 0) + smoothing for s in states]
        steps |= {(before, s): math.log(n[s] / sum(n)) for s in states}
    for kind, s in product(("gap", "question", "length"), states):
        seen = {e.partition(" ")[2]: n for e, n in counts.items() if e.startswith(f"{s} {kind}=")}
        all_seen = sum(seen.values()) + smoothing * (len(seen) + 1)
        features |= {(s, f): math.log((n + smoothing) / all_seen) for f, n in seen.items()}
        unseen[s, kind] = math.log(smoothing / all_seen)
    bare = [counts.get(f"{s} marker=", 0) for s in states]
    marks = [sums[f"own{s}"] + sums[f"others{s}"] + bare[s] + smoothing * (sums[f"kinds{s}"] + 2) for s in states]
    other_marker = [math.log((sums[f"others{s}"] + smoothing) / marks[s]) for s in states]
    unmarked = [math.log((bare[s] + smoothing) / marks[s]) for s in states]
    speakers = named.where("speaker").select("marker", F.array(*[
        F.coalesce(F.log((F.col(f"n{s}") + smoothing) / marks[s]), F.lit(other_marker[s])) for s in states]).alias("scores"))
    return TranscriptModel(LineModel(steps, features, unseen, unmarked, other_marker), speakers)


def parse_transcripts(rows: DataFrame, model: TranscriptModel, transcript_col: str = "transcript", turns_col: str = "turns") -> DataFrame:
    """``rows`` with ``turns_col``: role and text of each turn of the transcript, in order.

    Rows are independent. A NULL transcript, or one of empty lines, has no
    turns. A column named ``turns_col`` is replaced. The speaker markers of a
    transcript are joined to it, so no task holds those of all transcripts.
    """
    lines = model.lines

    @F.pandas_udf("array<string>")
    def markers(transcripts: pd.Series) -> pd.Series:
        return pd.Series([sorted({line.marker for line in read_lines(x)} - {""}) for x in transcripts], dtype=object)

    @F.pandas_udf(TURNS)
    def parse(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for transcripts, speakers in batches:
            yield pd.Series([[{"role": r, "text": t} for r, t in lines.turns(x, {m["marker"]: m["scores"] for m in own} if own is not None else {})]
                             for x, own in zip(transcripts, speakers)], dtype=object)

    said = F.col(transcript_col)
    packed = rows.select(F.sha2(said, 256).alias("digest"), said.alias("said"), F.struct(*[c for c in rows.columns if c != turns_col]).alias("row"))
    # Copies of a transcript share one digest, and so one list of markers.
    found = packed.select("digest", F.explode(markers("said")).alias("marker")).distinct().join(model.speakers, "marker")
    own = found.groupBy("digest").agg(F.collect_list(F.struct("marker", "scores")).alias("speakers"))
    return packed.join(own, "digest", "left").select("row.*", parse("said", "speakers").alias(turns_col))


def render_turns(rows: DataFrame, turns_col: str = "turns", chat_col: str = "chat") -> DataFrame:
    """``rows`` with ``chat_col``: every turn as ``<|role|>``, its text and ``<|end|>``, each on lines of its own.

    A ``<|`` inside a text is written ``<||``, so no text can pass for a mark;
    replacing every ``<||`` by ``<|`` gives the text back.
    """
    turn = F.transform(turns_col, lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), F.replace(t["text"], F.lit("<|"), F.lit("<||")), F.lit("\n<|end|>\n")))
    return rows.withColumn(chat_col, F.array_join(turn, ""))
