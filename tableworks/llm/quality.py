"""Keep documents that look like ordinary text of their language.

Two rules of thumb come first: a text needs some words, and not most of them may sit in
phrases that repeat. Then two histograms of the text, of its character classes and of
its language's common words, are compared with references counted over all texts of that
language. Every language has its own; one with too few texts to tell has none, and its
texts, like those without a language, are judged by the rules of thumb alone.
The measure is the Jensen-Shannon distance, 0 for equal and 1 for disjoint histograms.
Short texts have rough histograms, so the distances count only from a minimum length.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.llm.corpus import batches_of, read_documents, rows, stored

_SYMBOLS = b"#*$%&|<>"
#: Letters of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana, Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
_SPACES = b" \t\n\r\x0b\f"


def _byte_classes() -> np.ndarray:
    """One row per UTF-8 byte, one column per class; bytes inside a character have none."""
    classes = np.zeros((256, 7))
    for byte in range(256):
        char = chr(byte)
        if byte >= 0xC0:
            classes[byte, 6] = 1
        elif byte < 0x80:
            at = (0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit()
                  else 3 if byte in _SPACES else 4 if char in ".,;:!?'\"()-" else 5)
            classes[byte, at] = 1
    return classes


_CLASSES = _byte_classes()


@dataclass(frozen=True)
class QualityRule:
    """Limits of the verdict; distances apply from ``min_chars`` and ``min_words`` on."""

    fewest_words: int = 50
    most_repeated_percent: int = 50
    common_words: int = 64
    char_distance: float = 0.29
    word_distance: float = 0.45
    min_chars: int = 200
    min_words: int = 100
    #: Texts that a language needs for a reference. A few bad ones among fewer would distort it.
    reference_texts: int = 50


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Distance between two histograms, from 0 (equal shares) to 1 (nothing in common)."""
    p, q = p / max(p.sum(), 1e-300), q / max(q.sum(), 1e-300)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0.0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def char_histogram(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES


def repeated_words(words: Sequence, length: int = 3) -> int:
    """Words inside a run of three words (or ``length``) that the text holds twice or more."""
    runs = list(zip(*(words[at:] for at in range(length)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    repeated = np.fromiter((counts[run] > 1 for run in runs), bool, len(runs))
    covered = np.zeros(len(words), bool)
    for at in range(length):
        covered[at:at + len(runs)] |= repeated
    return int(covered.sum())


@dataclass(frozen=True)
class Reference:
    """What texts of one language look like: shares of character classes and common words."""

    chars: np.ndarray
    words: dict[bytes, int]
    word_shares: np.ndarray


def language_references(docs: DataFrame, rule: QualityRule) -> DataFrame:
    """One row per language with enough texts: ``lang`` and its ``_reference`` as JSON."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("n", pa.int64()), ("chars", pa.list_(pa.float64()))])
        sums: dict[str, np.ndarray] = {}
        counts: Counter = Counter()
        for lang, text in rows(batches):
            found = char_histogram(text.encode())
            sums[lang] = sums.get(lang, 0) + found / found.sum()
            counts[lang] += 1
        return batches_of(((lang, counts[lang], chars) for lang, chars in sums.items()), schema)

    texts = docs.select("lang", "text").where("lang is not null and text <> ''")
    chars = (texts.mapInArrow(task, "lang string, n long, chars array<double>").groupBy("lang")
             .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("chars")[at]) for at in range(_CLASSES.shape[1]))).alias("chars"))
             .where(F.col("n") >= rule.reference_texts).select("lang", "chars"))

    word = F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")
    counted = (texts.select("lang", word).where("word <> ''")
               .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    all_words = counted.groupBy("lang").agg(F.sum("n").alias("n_words"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = (counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= rule.common_words)
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top")))
    # A language whose texts hold no word needs no reference: none of them is kept.
    return stored(chars.join(all_words, "lang").join(common, "lang").select("lang", F.to_json(F.struct(
        "chars", "n_words", F.col("top.word").alias("words"), F.col("top.n").alias("counts"))).alias("_reference")),
        "language-references")


@lru_cache(maxsize=256)
def _reference(packed: str | None) -> Reference | None:
    if packed is None:
        return None
    found = json.loads(packed)
    return Reference(np.array(found["chars"]), {w.encode(): at for at, w in enumerate(found["words"])},
                     np.array([*found["counts"], found["n_words"] - sum(found["counts"])], float))


_VERDICTS = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("char_distance", pa.float64()),
    ("word_distance", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()),
])
_VERDICTS_DDL = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, char_distance double, word_distance double, "
                 "base_failed boolean, kept boolean")


def judge(text: str | None, reference: Reference | None, rule: QualityRule) -> tuple:
    """Counts, distances and verdict of one whole text, in the order of the result's columns."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < rule.fewest_words or 100 * repeated > rule.most_repeated_percent * len(words)
    chars = shares = None
    if reference and len(text) >= rule.min_chars:
        chars = jensen_shannon(char_histogram(data), reference.chars)
    if reference and len(words) >= rule.min_words:
        lower = text.lower().encode().split()
        other = len(reference.words)
        places = np.fromiter((reference.words.get(w, other) for w in lower), np.int64, len(lower))
        shares = jensen_shannon(np.bincount(places, minlength=other + 1), reference.word_shares)
    kept = not failed and (chars or 0) <= rule.char_distance and (shares or 0) <= rule.word_distance
    return (len(words), len(text) - sum(data.count(c) for c in _SPACES), sum(data.count(c) for c in _SYMBOLS),
            len(lines) - len(set(lines)), repeated, chars, shares, failed, kept)


def is_good(text: str, reference: Reference | None, rule: QualityRule) -> bool:
    """The verdict of :func:`judge`, but fair to scripts that put no spaces between words.

    In a text that is mostly Chinese, Japanese, Thai, Lao, Khmer or Burmese, two characters count as a word.
    """
    unspaced = 0 if text.isascii() else sum(map(len, _UNSPACED.findall(text)))
    if 2 * unspaced <= len(text):
        return judge(text, reference, rule)[-1]
    chars = "".join(text.split())
    if len(chars) < 2 * rule.fewest_words or 100 * repeated_words(chars, 6) > rule.most_repeated_percent * len(chars):
        return False
    return (not reference or len(text) < rule.min_chars
            or jensen_shannon(char_histogram(text.encode()), reference.chars) <= rule.char_distance)


def quality_verdicts(docs: DataFrame, rule: QualityRule = QualityRule(), id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its counts, its two distances (null below the minimum length), verdict.

    The distances are also null where the language is null or has too few texts for a reference.
    A null or empty text has no words and so isn't kept. Null ids and repeated rows stay as they
    are; other columns are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"))
    compared = docs.join(language_references(docs, rule), "lang", "left").select("doc_id", "text", "_reference")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(((key, *judge(text, _reference(packed), rule)) for key, text, packed in rows(batches)),
                          _VERDICTS)

    return compared.mapInArrow(task, _VERDICTS_DDL)


def drop_low_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """The documents that pass, with all their columns. An empty table stays empty."""
    @F.pandas_udf("boolean")
    def passes(texts, references):
        return texts.combine(references, lambda text, packed: is_good(text, _reference(packed or None), rule))

    compared = docs.join(language_references(docs, rule), "lang", "left")
    return compared.where(passes(F.coalesce("text", F.lit("")), F.coalesce("_reference", F.lit("")))).select(docs.columns)


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents of a folder."""
    return quality_verdicts(read_documents(spark, folder))
