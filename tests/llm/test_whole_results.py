"""Whole results against plain Python versions that follow the definitions row by row."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tableworks.llm import fingerprints, mixing, quality
from tableworks.llm import personal_data as pd
from tableworks.llm.corpus import tokenizer_path


def _poisson_count(uniform: float, rate: float) -> int:
    """The smallest count whose cumulative probability exceeds the number."""
    count, chance = 0, math.exp(-rate)
    reached = chance
    while reached <= uniform:
        count += 1
        chance *= rate / count
        reached += chance
    return count


def _drawn(docs) -> dict[int, float]:
    """The number from 0 to 1 that each document draws."""
    return dict(docs.selectExpr("doc_id", "shiftrightunsigned(xxhash64(11, doc_id), 11) / 9007199254740992D").collect())


def test_every_document_is_repeated_by_its_own_count(spark):
    rows = [(i, "x" * (i % 97), ["web", "web", "web", "books", None][i % 5]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text) + 1
    scale = 2 * sum(sizes.values()) / sum(map(math.sqrt, sizes.values()))
    drawn = _drawn(docs)
    expected = {(key, copy) for key, _, source in rows
                for copy in range(1, _poisson_count(drawn[key], scale / math.sqrt(sizes[source])) + 1)}
    found = mixing.mix_sources(docs, growth=2.0, copy_col="copy").select("doc_id", "copy").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_rows_without_an_id_are_in_random_order_too(spark):
    docs = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                    F.lit("web").alias("source"))
    order = [int(row.text) for row in mixing.mix_sources(docs, copy_col="copy").where("copy = 1").collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1


def _distance(p: list[float], q: list[float]) -> float:
    p, q = ([x / sum(h) for x in h] for h in (p, q))
    return math.sqrt(max(0.0, sum(x * math.log2(2 * x / (a + b)) for a, b in zip(p, q, strict=True) for x in (a, b) if x) / 2))


def _classes(text: str) -> list[int]:
    patterns = ("[a-z]", "[A-Z]", "[0-9]", r"[\x20\x09-\x0D]", r"[.,;:!?'\"()-]",
                r"[\x00-\x08\x0E-\x1F#$%&*+/<=>@\[\\\]^_`{|}~\x7F]", r"[^\x00-\x7F]")
    return [len(re.findall(pattern, text)) for pattern in patterns]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text.lower())


def test_distances_to_the_references(odd_docs, odd_rows):
    rule = quality.QualityRule(reference_texts=5, char_distance=0.2, word_distance=0.3)
    chars, words = {}, defaultdict(Counter)
    for _, text, lang, *_ in odd_rows:
        if lang and text:
            found = _classes(text)
            chars[lang] = [a + b / len(text) for a, b in zip(chars.get(lang, [0] * 7), found, strict=True)]
            words[lang].update(_words(text))
    expected = defaultdict(list)
    for key, text, lang, *_ in odd_rows:
        by_chars = by_words = None
        text = text or ""
        if lang and len(text) >= 200:
            by_chars = _distance(_classes(text), chars[lang])
        if lang and len(_words(text)) >= 100:
            common = sorted(words[lang], key=lambda w: (-words[lang][w], w.encode()))[:64]
            by_words = _distance(*([*(counts[w] for w in common), sum(counts.values()) - sum(counts[w] for w in common)]
                                   for counts in (Counter(_words(text)), words[lang])))
        expected[key].append((by_chars, by_words))
    found = quality.quality_verdicts(odd_docs, rule).collect()
    assert len(found) == len(odd_rows)
    for row in found:
        far = (row.char_distance or 0) > rule.char_distance or (row.word_distance or 0) > rule.word_distance
        assert row.kept == (not row.base_failed and not far)
        assert any((row.char_distance, row.word_distance) == pytest.approx(own, abs=1e-7) for own in expected[row.doc_id]), row
    assert {row.kept for row in found if not row.base_failed} == {True, False}


def _revealed(texts: dict[int, str], rule: pd.ContextRule) -> dict[int, list[tuple]]:
    """Score contexts and identifiers with dictionaries, and read off what reliable contexts introduce."""
    found = {key: pd.mentions(text, pd.formed_spans(text), rule) for key, text in texts.items()}
    edges = defaultdict(set)  # the kinds that an identifier has by its form, for each context before it
    for mention in (m for own in found.values() for m in own):
        for context in mention["contexts"]:
            edges[context, mention["instance"]] |= {mention["kind"]} - {None}
    reliable = defaultdict(set)
    for kind in pd.KINDS:
        known = defaultdict(float)
        for (_, instance), kinds in edges.items():
            known[instance] = max(known[instance], float(kind in kinds))
        for _ in range(rule.rounds):
            members = defaultdict(list)
            for (context, instance), kinds in edges.items():
                members[context].append((known[instance], kind in kinds))
            worth = {c: sum(w for w, _ in own) / (len(own) + rule.doubt) for c, own in members.items()}
            known = defaultdict(float)
            for (context, instance), kinds in edges.items():
                known[instance] = max(known[instance], float(kind in kinds), worth[context])
        for context, own in members.items():
            if worth[context] >= rule.confidence and sum(seed for _, seed in own) >= rule.fewest_seeds:
                reliable[context].add(kind)
    result = {}
    for key, own in found.items():
        spans = []
        for m in own:
            kinds = set().union(*(reliable[c] for c in m["contexts"])) if m["kind"] is None else set()
            if sum(map(str.isdecimal, m["instance"])) < rule.fewest_digits:
                kinds &= {"email"}
            if kinds:
                spans.append((min(kinds), m["start"], m["end"]))
        result[key] = sorted(spans)
    return result


def test_contexts_are_scored_as_in_a_plain_graph(spark):
    """The identifiers are made up for the test."""
    rng = random.Random(8)
    leads = ["call me at", "phone:", "mail", "write to", "order no", "host", "in the year", "ask"]
    kinds = [lambda: f"+1 555 {rng.randint(1000000, 1000400)}", lambda: f"555-{rng.randint(10000, 10400)}",
             lambda: f"user{rng.randint(0, 300)}@example.org", lambda: f"user{rng.randint(0, 300)}@intranet",
             lambda: f"10.0.0.{rng.randint(0, 255)}", lambda: str(rng.randint(10000, 10900)), lambda: "someone"]
    weights = {lead: [rng.random() ** 6 for _ in kinds] for lead in leads}
    texts = {key: ", then ".join(f"{lead} {rng.choices(kinds, weights[lead])[0]()}" for lead in rng.choices(leads, k=4))
             for key in range(1500)}
    expected = _revealed(texts, pd.ContextRule())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: [tuple(span) for span in row.revealed] for row in pd.personal_data(docs).collect()}
    assert found == expected
    assert sum(map(bool, expected.values())) > 50


def test_a_joined_lexicon_gives_the_same_fingerprints(odd_docs):
    sent = fingerprints.FingerprintRule()
    one, other = (fingerprints.fingerprint_documents(odd_docs, rule) for rule in (sent, replace(sent, most_sent=0)))
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, other.collect()))


def test_the_pipeline_packs_exactly_the_expected_texts(spark, scratch):
    """Good texts stay; junk and near copies go; the address, made up for the test, is replaced."""
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(500)]
    good = {key: " ".join(rng.choices(vocabulary, k=rng.randint(110, 900))) for key in range(80)}
    copies = {100 + key: good[key] + " end" for key in range(0, 80, 4)}
    junk = {200: "the same words again " * 40, 201: "too short", 202: None, 203: ""}
    private = {300: good[7][::-1] + " write to jane@example.org today"}
    rows = [(key, text, "en", "web", len(text or "")) for key, text in (good | copies | junk | private).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")

    tokenizer, drawn = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), _drawn(docs)
    expected = Counter()
    for key, text in (good | {300: private[300].replace("jane@example.org", "[email]")}).items():
        expected[key, (*tokenizer.encode(text, add_special_tokens=False).ids, 1)] += _poisson_count(drawn[key], 1.0)
    examples = defaultdict(list)
    for piece in corpus_pipeline.run(spark, scratch).collect():
        examples[piece.doc_id, piece.example_id].append(piece)
    found = Counter()
    for (key, _), pieces in examples.items():
        pieces.sort(key=lambda p: p.start)
        found[key, tuple(np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist())] += 1
    assert found == +expected
