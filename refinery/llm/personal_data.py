"""Find and redact personal data in text: email addresses, IP addresses, payment cards and phone numbers.

Plain identifiers are matched on the text as it is. Disguised ones ("jane
(at) mail (dot) org", "plus one five five five ...", look-alike letters) are
found by rewriting the text with a chain of transducers that keep, for every
character they write, the source characters it came from. The same matchers
run on the rewritten text, and their spans are mapped back to the source.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", domain.end() if domain else at + 1)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for chain in _DOTTED.finditer(text):
        parts = chain.group().split(".")
        start = chain.start()
        # A chain of eight numbers reads as two addresses.
        for at in range(0, len(parts) - 3, 4):
            four = parts[at: at + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m.group())
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m.group())) <= 15:
            yield m.span()


_MATCHERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _emails, "ip": _ips, "card": _cards, "phone": _phones}

# Cyrillic and Greek letters that look like ASCII ones.
_LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι",
                       "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoi", strict=True))
# Full-width forms of ASCII characters.
_LOOKALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}
_LOOKALIKE = re.compile("[" + re.escape("".join(_LOOKALIKES)) + "]")

# In English, Spanish, French and German.
_DIGIT_WORDS = {word: digit for words in (
    "zero one two three four five six seven eight nine", "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf", "null eins zwei drei vier fünf sechs sieben acht neun",
    "null eins zwo drei vier fuenf sechs sieben acht neun") for word, digit in zip(words.split(), "0123456789", strict=True)}
_DOT_WORDS = ("dot", "punto", "point", "punkt")
_DOT, _PLUS = "(?:" + "|".join(_DOT_WORDS) + ")", "(?:plus|más|mas)"
# Grouped by first letter, which is faster to search for.
_ONE_DIGIT = "(?:" + "|".join(f"{a}(?:" + "|".join(w[1:] for w in sorted(_DIGIT_WORDS, key=len, reverse=True) if w[0] == a) + ")"
                              for a in sorted({w[0] for w in _DIGIT_WORDS})) + ")"
_DIGIT_WORD = re.compile(rf"(?P<plus>{_PLUS})|(?P<dot>{_DOT})|{_ONE_DIGIT}", re.I)
# Four or more spelled digits in a row, with "plus" before them and "dot" between them.
_SPELLED = re.compile(rf"\b(?:{_PLUS}[\s,-]+)?{_ONE_DIGIT}(?:[\s,-]+(?:{_DOT}[\s,-]+)?{_ONE_DIGIT}\b){{3,}}", re.I)

# A cheap test on lower-cased text: without it, the pattern above cannot match.
_TWO_SPELLED = re.compile(rf"{_ONE_DIGIT}[\s,-]+(?:{_DOT}[\s,-]+)?{_ONE_DIGIT}")

_AT = "(?:at|arroba|arobase)"
_BRACKETED_AT = re.compile(rf"[\[({{<]\s*(?:{_AT}|@)\s*[\])}}>]\s*", re.I)
_BRACKETED_DOT = re.compile(rf"[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*", re.I)
_SPOKEN_DOT = re.compile(rf"\s+{_DOT}\s+", re.I)
_ANY_DOT = rf"(?:\.|\s+{_DOT}\s+|\s*[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*)"
# All country domains and common general ones: what a bare "at" needs, as in "jane at example dot it".
_TOP_LEVEL = "(?:" + "|".join("""com net org edu gov mil int info biz name pro app dev xyz online site shop store tech cloud email blog
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm
    cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw
    gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc
    md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt
    pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz
    ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split()) + ")"
# "look at the dot in ..." names no domain.
_SPOKEN_AT = re.compile(rf"(?<=[A-Za-z0-9])\s+{_AT}\s+(?!(?:an?|the|this|that|each|every|one)\s)"
                        rf"(?=(?P<domain>[A-Za-z0-9-]++(?:{_ANY_DOT}[A-Za-z0-9-]++)*?{_ANY_DOT}{_TOP_LEVEL})\b)", re.I)
_DOTTED_NAME = re.compile(rf"[A-Za-z0-9_%+-]\s+{_DOT}\s+[A-Za-z0-9._%+-]+\Z", re.I)
# Around an at sign, dot words join names; any letters can be the top-level domain.
_SPOKEN_DOMAIN = re.compile(rf"(?<=@)[A-Za-z0-9-]++(?:(?:\.|\s+{_DOT}\s+)[A-Za-z0-9-]++)*(?:\.|\s+{_DOT}\s+)[A-Za-z]{{2,}}", re.I)
_SPOKEN_NAME = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\s+{_DOT}\s+[A-Za-z0-9._%+-]++)+(?=@)", re.I)
_SPOKEN_NUMBER_DOT = re.compile(rf"(?<=[0-9])\s+{_DOT}\s+(?=[0-9])", re.I)


class Rewritten(NamedTuple):
    """A text and the source range of each of its characters."""

    text: str
    starts: list[int]
    ends: list[int]

    def replace(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """Replace ranges, given in order, each by at most one character."""
        text, starts, ends, at = [], [], [], 0
        for start, end, new in edits:
            text += [self.text[at:start], new]
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            if new:
                starts.append(self.starts[start])
                ends.append(self.ends[end - 1])
            at = end
        return Rewritten("".join(text) + self.text[at:], starts + self.starts[at:], ends + self.ends[at:])


def _plain_letters(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), _LOOKALIKES[m.group()]) for m in _LOOKALIKE.finditer(text)]


def _digits_for_words(text: str) -> list[tuple[int, int, str]]:
    edits = []
    if not _TWO_SPELLED.search(text.lower()):
        return edits
    for run in _SPELLED.finditer(text):
        end = run.start()
        for word in _DIGIT_WORD.finditer(text, *run.span()):
            if end < word.start():
                edits.append((end, word.start(), ""))
            edits.append((*word.span(), "+" if word["plus"] else "." if word["dot"] else _DIGIT_WORDS[word.group().lower()]))
            end = word.end()
    return edits


def _in_order(edits: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The edits by start, without those that overlap an earlier one."""
    kept: list[tuple[int, int, str]] = []
    for edit in sorted(edits):
        if not kept or edit[0] >= kept[-1][1]:
            kept.append(edit)
    return kept


def _has_dot_word(text: str) -> bool:
    return any(map(text.lower().__contains__, _DOT_WORDS))


def _bracketed(text: str, pattern: re.Pattern[str], sign: str) -> list[tuple[int, int, str]]:
    """Edits that put ``sign`` for each match and the white space before it."""
    edits = []
    for m in pattern.finditer(text):
        start = m.start()
        while start and text[start - 1].isspace():
            start -= 1
        edits.append((start, m.end(), sign))
    return edits


def _at_signs_for_words(text: str) -> list[tuple[int, int, str]]:
    edits = _bracketed(text, _BRACKETED_AT, "@")
    for m in _SPOKEN_AT.finditer(text) if _has_dot_word(text) else ():
        # "see more at example.com" is no address: the domain or the name must be disguised too.
        if not _DOMAIN.fullmatch(m["domain"]) or _DOTTED_NAME.search(text, max(0, m.start() - 100), m.start()):
            edits.append((*m.span(), "@"))
    return _in_order(edits)


def _dots_for_words(text: str) -> list[tuple[int, int, str]]:
    edits = _bracketed(text, _BRACKETED_DOT, ".")
    if _has_dot_word(text):
        edits += [(*m.span(), ".") for m in _SPOKEN_NUMBER_DOT.finditer(text)]
        for pattern in (_SPOKEN_DOMAIN, _SPOKEN_NAME) if "@" in text else ():
            edits += [(*m.span(), ".") for part in pattern.finditer(text) for m in _SPOKEN_DOT.finditer(text, *part.span())]
    return _in_order(edits)


_TRANSDUCERS = (_plain_letters, _digits_for_words, _at_signs_for_words, _dots_for_words)


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end (code points, end exclusive) and whether disguised, by start and then by kind.

    Plain matches of one kind are leftmost and do not overlap; kinds may
    overlap each other. A disguised match is added only where it overlaps no
    plain one. NULL and empty texts have none.
    """
    if not text:
        return []
    found = [(kind, *span, False) for kind, spans in _MATCHERS.items() for span in spans(text)]
    rewritten = None
    for transducer in _TRANSDUCERS:
        edits = transducer(rewritten.text if rewritten else text)
        if edits:
            if rewritten is None:
                rewritten = Rewritten(text, list(range(len(text))), list(range(1, len(text) + 1)))
            rewritten = rewritten.replace(edits)
    if rewritten:
        taken = [(s, e) for _, s, e, _ in found]
        for kind, spans in _MATCHERS.items():
            for start, end in spans(rewritten.text):
                s, e = rewritten.starts[start], rewritten.ends[end - 1]
                if text[s:e] != rewritten.text[start:end] and not any(s < b and a < e for a, b in taken):
                    found.append((kind, s, e, True))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _span_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    names = ("kind", "start", "end", "disguised")
    for texts in batches:
        yield pd.Series([[dict(zip(names, span)) for span in find_spans(t)] for t in texts], dtype=object)


def redact_text(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind, as in ``[email]``; NULL stays NULL."""
    parts, at = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def _redacted_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([redact_text(t) for t in texts], dtype=object)


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """``docs`` with ``spans_col``, the personal data in each row's whole text, plain and disguised.

    Rows are independent: repeated rows repeat their spans, a NULL or empty
    text has an empty list, and an empty table gives an empty result.
    """
    return docs.withColumn(spans_col, F.pandas_udf(_span_batches, SPANS)(F.col(text_col)))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each identifier in ``text_col`` replaced by its kind, such as ``[email]``."""
    return docs.withColumn(text_col, F.pandas_udf(_redacted_batches, "string")(F.col(text_col)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of their spans, and all spans, disguised ones included."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("personal_data")).alias("spans"))
