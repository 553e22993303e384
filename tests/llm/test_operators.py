"""Corpus operators on small tables made up for these tests, against brute force and known outcomes."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import (
    context_tree,
    decontamination,
    nearest,
    personal_data,
    simhash,
    token_counts,
    tokenization,
    toxicity,
    transcripts,
    url_filter,
)
from refinery.llm.byte_bpe import default_vocabulary
from refinery.operators.components import connected_components

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river bank"
# Made-up texts: NULL, empty, no words, copies, near copies, personal data, special tokens, a long run.
TEXTS = [None, "", " \t\n", PROSE, PROSE, PROSE + " today", "mail ann@example.org or +1 (555) 555-0100", "naïve «Ärger» 中文 <|endoftext|> it's",
         "x" * 5000, (PROSE + "\n") * 60]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with repeated and NULL ids and a column whose name clashes with the operators' own."""
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(3, PROSE, "other"), (None, PROSE, "other")]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)}
    assert connected_components(links.where("false")).count() == 0


@pytest.mark.parametrize("cell_rows", [3, 20_000])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, cell_rows):
    random = np.random.default_rng(5)
    values = set()
    for base in random.integers(0, 2**63, 12):
        for _ in range(8):
            base ^= sum(1 << int(b) for b in random.choice(62, random.integers(0, 5), replace=False))
            values.add(int(base))
    values = sorted(values)
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 4 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {v: new if r == old else r for v, r in root.items()}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), cell_rows=cell_rows)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == root


def test_near_duplicates(docs):
    rows = {(r["doc_id"], r["component_id"]) for r in simhash.simhash_components(docs).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 3), (4, 3), (None, 3)} <= rows
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in rows})
    assert simhash.simhash_components(docs.where("false")).count() == 0


def test_benchmark_text_is_found_and_removed(spark, docs):
    passage = " ".join(PROSE.upper().split()[4:16])
    items = spark.createDataFrame([(7, passage + "!"), (8, "fox, jumps"), (9, None), (7, passage)], "item_id long, text string")
    hits = {r["id"]: r for r in decontamination.benchmark_hits(docs, items).where("id IS NOT NULL").collect()}
    assert hits[3]["copies"] == 2 and [tuple(s) for s in hits[3]["spans"]] == [(3, 16)] and hits[3]["items"] == ["7", "8"]
    assert not hits[0]["spans"] and hits[0]["n_words"] == 0 and not hits[8]["spans"]
    shuffled = decontamination.benchmark_hits(docs, items, broadcast_bytes=0)
    assert sorted(shuffled.collect(), key=str) == sorted(decontamination.benchmark_hits(docs, items).collect(), key=str)
    kept = decontamination.remove_benchmark_text(docs, items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 6, 7, 8]
    cut = decontamination.remove_benchmark_text(docs, items, whole_documents=False).where("doc_id = 5").first()["text"]
    assert cut == " ".join(["the quick brown", *PROSE.split()[16:], "today"])


@pytest.mark.parametrize("text, expected", [
    ("write to a.b@mail.example.com.", [("email", 9, 29, False)]), ("1.2.3.4.5.6.7.8", [("ip", 0, 7, False), ("ip", 8, 15, False)]),
    ("1.2.3.256", []), ("card 4111 1111 1111 1111", [("card", 5, 24, False)]), ("card 4111 1111 1111 1112", []),
    ("ann (at) example [dot] org", [("email", 0, 26, True)]), ("look at this dot pattern", []), (None, []), ("", [])])
def test_personal_data_spans(text, expected):
    assert personal_data.find_spans(text) == expected


@pytest.mark.parametrize("kind, text", [
    # Made-up addresses and numbers.
    ("email", "jane (at) example dot com"), ("email", "jane@example dot com"), ("email", "jane at example dot it"), ("email", "jane at example (dot) com"),
    ("email", "jane dot doe at example dot com"), ("email", "jane@example dot museum"), ("ip", "192 dot 168 dot 0 dot 1"),
    ("phone", "más uno cinco cinco cinco cero uno dos tres cuatro cinco"), ("phone", "plus un cinq cinq cinq zéro un deux trois quatre cinq"),
    ("phone", "plus eins fünf fünf fünf null eins zwei drei vier sechs")])
def test_disguises_are_found_whole(kind, text):
    assert personal_data.find_spans(f"¡{text}!") == [(kind, 1, len(text) + 1, True)]


@pytest.mark.parametrize("text", ["look at the dot in the middle", "read more at example.com to get the point", "3 dot 5 people at noon"])
def test_ordinary_words_are_no_disguise(text):
    assert personal_data.find_spans(text) == []


def test_personal_data_is_redacted(docs):
    texts = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(docs).collect()}
    assert texts[6] == "mail [email] or [phone]" and texts[0] is None and texts[8] == TEXTS[8]


def test_tokens_match_the_tokenizers_library(docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.fspath(default_vocabulary()))
    rows = token_counts.count_tokens(tokenization.decode_ids(tokenization.encode_texts(docs))).collect()
    for r in rows:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["token_ids"], r["decoded"], r["n_tokens"]) == (ids, r["text"] or "", len(ids))


def test_nearest_neighbours_of_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [None, 1.0])]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0)]


def test_toxicity_is_learned_from_document_labels(spark):
    clean = PROSE.split()
    rows = [(i, f"{' '.join(clean[i % 9:])}. {'What a zorgle' if i % 3 == 0 else 'What a day'}! {clean[i % 11]}.", int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table.select("doc_id", "toxic"))
    assert model.score("Such a ZORGLE, they said.") > 0.5 > model.score(PROSE)
    assert model.score("") < 0.5
    text = "Fine. Such a zorgle! Fine."
    assert [text[s:e].strip() for s, e, p in model.sentences(text) if p > 0.5] == ["Such a zorgle!"]


def test_url_rules(spark):
    urls = ["http://WWW.Example.org/en/12?x", "https://example.org/es/", "http://badexample.org/es/", "http://a.org", "no scheme", None, "http://b.com/de/#f"]
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    found = sorted((r["page_id"], r["rule"] or "", r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect())
    assert found == [(0, "example.org/en/1", "block")] * 2 + [(1, "example.org/es/", "block"), (2, "org/", "allow"), (3, "", "allow"),
                                                          (4, "", "allow"), (5, "", "allow"), (6, "com/de/", "block")]


def test_context_tree_prefers_text_like_its_training(spark, docs):
    rows = spark.createDataFrame([(1, PROSE[:60]), (2, PROSE[:60][::-1]), (3, None)], "doc_id long, text string")
    scored = {r["doc_id"]: r for r in context_tree.score_texts(rows, docs.where("doc_id IN (3, 9)")).collect()}
    assert scored[1]["score"] > scored[2]["score"] and scored[3]["score"] == 0 and scored[3]["n_tokens"] == 1
    top = context_tree._mixed_top(*np.zeros((3, 256, 256)))
    chances = 10.0 ** context_tree._cell_logs(np.arange(50 * 256), np.ones(50 * 256, np.int64), top).reshape(-1, 256)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)


def _tree_chance(training, context, byte):
    """Chance of a byte after a context, by context-tree weighting as defined, over all positions of the training texts."""
    depth = context_tree.DEPTH
    seen = [((bytes(depth) + t)[i: i + depth][::-1], t[i]) for t in training for i in range(len(t))]
    chance = 1.0
    for bit in range(8):
        own = [(c, b >> (7 - bit) & 1) for c, b in seen if b >> (8 - bit) == byte >> (8 - bit)]

        def weigh(rows, d):
            """Log probability of the rows below a node of depth d, by its own counts and in all."""
            ones = sum(b for _, b in rows)
            kt = math.lgamma(len(rows) - ones + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(len(rows) + 1) - math.log(math.pi)
            if d == depth:
                return kt, kt
            below = sum(weigh([r for r in rows if r[0][d] == c], d + 1)[1] for c in {r[0][d] for r in rows})
            return kt, np.logaddexp(kt, below) - math.log(2)

        one, left, rows = 0.0, 1.0, own
        estimate = 0.5
        for d in range(depth + 1):
            rows = [r for r in rows if r[0][:d] == context[::-1][:d]]
            estimate = (sum(b for _, b in rows) + 0.5) / (len(rows) + 1) if rows else estimate
            kt, whole = weigh(rows, d)
            share = math.exp(kt - math.log(2) - whole) if d < depth else 1
            one, left = one + left * share * estimate, left * (1 - share)
        chance *= one if byte >> (7 - bit) & 1 else 1 - one
    return chance


def test_context_tree_tells_all_contexts_apart(spark):
    # Made-up texts: what follows depends on whole bytes ('.' or 'n', 'é') and on the fifth byte back.
    training = ["a.x any a.x any", "1abcd2 3abcd4 " * 10, "é1 i2 é1", ""]
    asked = ["a.x", "any", "3abcd4", "3abcd2", "zé", None]
    rows = context_tree.score_texts(spark.createDataFrame([(t, t) for t in asked], "name string, text string"),
                                    spark.createDataFrame([(t,) for t in training], "text string")).collect()
    known = [t.encode() for t in training]
    for r in rows:
        text = bytes(context_tree.DEPTH) + (r["name"] or "").encode()
        chances = [_tree_chance(known, text[i - context_tree.DEPTH: i], text[i]) for i in range(context_tree.DEPTH, len(text))]
        assert r["score"] == pytest.approx(sum(map(math.log10, chances)), abs=1e-5)
    scores = {r["name"]: r["score"] for r in rows}
    assert len(rows) == len(asked) and scores["3abcd4"] > scores["3abcd2"]


def test_transcript_roles_are_recovered(spark, monkeypatch):
    # Made-up chats; the parser learns the markers from some of them.
    def chat(i):
        return f"User: question {i}?\nmore words\n\nAssistant: answer {i}.\n\nUser: thanks {i}\n\nAssistant: bye"

    labels = [("user", True), ("user", False), ("assistant", True), ("user", True), ("assistant", True)]
    known = spark.createDataFrame([(chat(i), labels) for i in range(30)], "transcript string, turns array<struct<role:string,starts:boolean>>")
    model = transcripts.train_transcripts(known)
    # Copies, no text, and columns named like those of the parser.
    rows = spark.createDataFrame([(1, chat(99), "a"), (2, chat(99), "b"), (3, None, "c"), (4, "\n \n", "d"), (5, "plain", "e")],
                                 "digest int, transcript string, speakers string")
    parsed = transcripts.parse_transcripts(rows, model)
    assert parsed.columns == ["digest", "transcript", "speakers", "turns"]
    found = {r["digest"]: (r["speakers"], [tuple(t) for t in r["turns"]]) for r in parsed.collect()}
    turns = [("user", "question 99?\nmore words"), ("assistant", "answer 99."), ("user", "thanks 99"), ("assistant", "bye")]
    assert found == {1: ("a", turns), 2: ("b", turns), 3: ("c", []), 4: ("d", []), 5: ("e", [(found[5][1][0][0], "plain")])}
    assert transcripts.parse_transcripts(rows.where("false"), transcripts.train_transcripts(known.where("false"))).count() == 0
    # Made-up chat whose first turn has two paragraphs.
    lines = transcripts.read_lines("User: one\n\ntwo\n\nAssistant: three")
    states = [transcripts.STATES.index(s) for s in (("user", True), ("user", False), ("assistant", True))]
    monkeypatch.setattr(transcripts.LineModel, "path", lambda self, lines, speakers: states)
    speakers = {r["marker"]: r["scores"] for r in model.speakers.collect()}
    assert len(lines) == 3 and model.lines.turns("User: one\n\ntwo\n\nAssistant: three", speakers) == [("user", "one\n\ntwo"), ("assistant", "three")]


def test_rare_speaker_markers_are_kept(spark):
    # Made-up chats with thousands of speaker names.
    names = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(6000)]
    rows = [("\n".join(f"{n}: yes" for n in names[i: i + 100]), [("user", True)] * 100) for i in range(0, 6000, 100)] * 2
    known = spark.createDataFrame(rows, "transcript string, turns array<struct<role:string,starts:boolean>>")
    assert {r["marker"] for r in transcripts.train_transcripts(known).speakers.collect()} == set(names)
