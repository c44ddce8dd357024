"""Find personal data by its form, and identifiers of other forms by their context.

E-mail addresses, IP addresses, card and phone numbers have forms that patterns match;
these are the seeds. The words before a seed make a context, such as ``call me at``.
Contexts and the identifiers they introduce form a graph. In each round a context is
worth the mean confidence of its identifiers, and an identifier as much as the best
context that introduces it. Contexts that stay reliable then reveal identifiers that no
form matches, such as a phone number without a country code or ``jane@intranet``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.corpus import batches_of, read_documents, rows, stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it, so a long row of digits is tried once.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]{4}|[0-9][0-9.\x20()-]{5}")
#: What may be an identifier: an address, groups of digits with single spaces between them, or a word
#: with digits, perhaps with letters and separators.
_IDENTIFIER = re.compile(r"""(?<!\S)[^\w\s]*+(?P<all>
    (?P<address>\w[\w.+%-]*+(?:@|[(\[]at[)\]])\w[\w.+%-]*)
    |[0-9][0-9().-]*+(?![\w/@])(?:(?<=[0-9)])\x20\(?[0-9][0-9().-]*+(?![\w/@]))++
    |[\w.@()/-]*[0-9][\w.@()/-]*)""", re.VERBOSE)
_AT_SIGNS = ("@", "(at)", "[at]")
_WORD = re.compile(r"\w+")
_TO_DIGIT = bytes(48 if 48 <= b < 58 else 32 for b in range(256))

Span = tuple[str, int, int]


@dataclass(frozen=True)
class ContextRule:
    """When a context is reliable enough to reveal identifiers."""

    rounds: int = 3
    #: Different seeds that a context must introduce.
    fewest_seeds: int = 5
    confidence: float = 0.6
    #: Identifiers of no confidence that every context is taken to have besides its own.
    doubt: float = 1.0
    #: Digits that an identifier needs, unless it is an address.
    fewest_digits: int = 5


def _emails(text: str) -> Iterator[Span]:
    """From each @ back over the local part, at most to the end of the match before."""
    last, at = 0, text.find("@")
    while at >= 0:
        end = _DOMAIN.match(text, at)
        if end:
            start = at
            while start > last and (found := len(part := text[max(last, start - 64):start]) - len(part.rstrip(_LOCAL))):
                start -= found
                if found < len(part):
                    break
            if start < at:
                last = end.end()
                yield "email", start, last
        at = text.find("@", max(at + 1, last))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def formed_spans(text: str) -> list[Span]:
    """Personal data that its form gives away, kind by kind and then by place."""
    found = list(_emails(text)) if "@" in text else []
    if not _DIGITS.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _contexts(text: str, start: int) -> list[str]:
    """The last two words before a place, and the last one alone."""
    back = 80
    while len(words := _WORD.findall(text[max(0, start - back):start])) < 3 and back < start:
        back *= 2  # the first word of a stretch may be cut
    words = [w.lower() for w in words[-2:]]
    return [" ".join(words[at:]) for at in range(len(words))]


def _candidates(text: str, spans: list[Span], rule: ContextRule) -> Iterator[tuple[int, int]]:
    """Places between the given spans that look like identifiers."""
    last = 0
    for seed_start, seed_end in [*sorted((start, end) for _, start, end in spans), (len(text), len(text))]:
        for m in _IDENTIFIER.finditer(text, last, max(last, seed_start)):
            start, found = m.start("all"), m["all"]
            if found.count(")") > found.count("(") and text[start - 1:start] == "(":
                start -= 1
            if m["address"] or sum(map(str.isdigit, found)) >= rule.fewest_digits:
                yield start, m.end() - len(found) + len(found.rstrip("._-/("))
        last = max(last, seed_end)


def _instance(found: str) -> str:
    """What makes two identifiers equal: their letters in lower case, or a hash of these if they are long."""
    found = found.lower()
    return found if len(found) <= 256 else xxhash.xxh3_128_hexdigest(found.encode())


def mentions(text: str, spans: list[Span], rule: ContextRule) -> list[dict]:
    """Seeds, and other words that look like identifiers, with the contexts before them."""
    found = [(kind, start, end) for kind, start, end in spans]
    if _DIGITS.search(text) or any(sign in text for sign in _AT_SIGNS):
        found += [(None, start, end) for start, end in _candidates(text, spans, rule)]
    return [{"kind": kind, "start": start, "end": end, "instance": _instance(text[start:end]),
             "contexts": contexts} for kind, start, end in found if (contexts := _contexts(text, start))]


_MENTION = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                      ("instance", pa.string()), ("contexts", pa.list_(pa.string()))])
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_SCANNED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("formed", pa.list_(_SPAN)),
                      ("mentions", pa.list_(_MENTION))])
_SPANS_DDL = "array<struct<kind:string,start:long,end:long>>"


def _scan(docs: DataFrame, rule: ContextRule) -> DataFrame:
    def one(key: int | None, text_key: int, text: str | None) -> tuple:
        spans = formed_spans(text or "")
        return (key, text_key, [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans],
                mentions(text or "", spans, rule))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((one(*row) for row in rows(batches)), _SCANNED)

    return docs.mapInArrow(task, f"doc_id long, text_key long, formed {_SPANS_DDL}, mentions array<struct<"
                                 "kind:string,start:long,end:long,instance:string,contexts:array<string>>>")


def reliable_contexts(found: DataFrame, rule: ContextRule) -> DataFrame:
    """Score contexts against identifiers in rounds; return context and kind of the reliable ones.

    ``found`` has a row per mention with its kind (null: none known), instance and contexts.
    Each pair of context and identifier counts once, however often it occurs, so copied
    documents lend no weight.
    """
    edges = stored(found.select(F.explode("contexts").alias("context"), "instance", "kind").groupBy(
        "context", "instance").agg(*(F.max((F.col("kind") == k).cast("double")).alias(f"seed_{k}") for k in KINDS)
                                   ).fillna(0.0), "context-graph")
    seeds = edges.groupBy("instance").agg(*(F.max(f"seed_{k}").alias(k) for k in KINDS))
    known, scores = seeds, None
    for _ in range(rule.rounds):
        worth = [(F.sum(k) / (F.count(F.lit(1)) + F.lit(rule.doubt))).alias(f"of_{k}") for k in KINDS]
        support = [F.sum(f"seed_{k}").alias(f"n_{k}") for k in KINDS]
        scores = edges.join(known, "instance").groupBy("context").agg(*worth, *support)
        known = edges.join(scores.select("context", *(f"of_{k}" for k in KINDS)), "context").groupBy("instance").agg(
            *(F.max(F.greatest(f"seed_{k}", f"of_{k}")).alias(k) for k in KINDS))
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(f"of_{k}").alias("worth"),
                                         F.col(f"n_{k}").alias("seeds")) for k in KINDS))).alias("scored")
    return scores.select("context", kinds).where(
        (F.col("scored.worth") >= rule.confidence) & (F.col("scored.seeds") >= rule.fewest_seeds)
    ).select("context", "scored.kind")


def personal_data(docs: DataFrame, rule: ContextRule = ContextRule(), id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key (a hash of its text), ``formed`` and ``revealed`` spans.

    Spans are (kind, start, end) in characters: those found by form, and those that contexts
    reveal. A null or empty text has none; null ids and repeated rows stay as they are;
    other columns are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    scanned = stored(_scan(docs, rule), "personal-data")
    found = scanned.select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*")
    contexts = reliable_contexts(found, rule).withColumnRenamed("kind", "new_kind")
    n_digits = F.length(F.regexp_replace("instance", r"\P{Nd}", ""))  # too few for a number: only an address
    revealed = (
        found.where("kind is null").withColumn("context", F.explode("contexts")).join(contexts, "context")
        .where((F.col("new_kind") == "email") | (n_digits >= rule.fewest_digits))
        .groupBy("doc_id", "text_key", "start", "end").agg(F.min("new_kind").alias("kind"))
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("new")))
    revealed = revealed.toDF("of_id", "of_key", "new")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    return scanned.join(revealed, same, "left").select(
        "doc_id", "text_key", "formed", F.coalesce("new", F.array().cast(_SPANS_DDL)).alias("revealed"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and then by start, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"].alias("s"),
                                                  s["end"].alias("e"), s["kind"].alias("name")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(
        ":", s["name"], s["s"].cast("string"), s["e"].cast("string"))), ",")


def _apart(spans: Column) -> Column:
    """Spans by place, with those that overlap joined into one of the first one's kind."""
    def one(found: list[dict]) -> list[dict]:
        joined: list[dict] = []
        for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if joined and span["start"] < joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
            else:
                joined.append(dict(span))
        return joined

    return F.pandas_udf(lambda found: found.map(one), _SPANS_DDL)(spans)


def redact_personal_data(docs: DataFrame, rule: ContextRule = ContextRule()) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind, as ``[email]``.

    All columns stay; ``n_chars`` becomes the new text's length where that column exists.
    """
    found = (personal_data(docs, rule).withColumn("spans", F.concat("formed", "revealed")).where("size(spans) > 0")
             .groupBy("doc_id", "text_key").agg(F.first("spans").alias("spans"))
             .select(F.col("doc_id").alias("_pd_id"), F.col("text_key").alias("_pd_key"), _apart("spans").alias("_pd")))
    joined = docs.join(found, docs.doc_id.eqNullSafe(F.col("_pd_id")) & (F.xxhash64(docs.text) == F.col("_pd_key")), "left")
    text, spans = F.col("text"), F.col("_pd")
    before = F.transform(spans, lambda span, at: F.concat(
        F.substring(text, (last := F.when(at > 0, F.get(spans, at - 1)["end"]).otherwise(F.lit(0))).cast("int") + 1,
                    (span["start"] - last).cast("int")), F.lit("["), span["kind"], F.lit("]")))
    rest = F.substring(text, F.element_at(spans, -1)["end"].cast("int") + 1, F.length(text))
    clean = F.when(spans.isNotNull(), F.concat(F.array_join(before, ""), rest)).otherwise(text)
    new = {"text": clean}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(spans.isNotNull(), F.length(clean).cast("long")).otherwise(F.col("n_chars"))
    return joined.withColumns(new).select(docs.columns)


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of what its form shows, and all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("formed", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(read_documents(spark, folder)).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("formed")), 256).alias("base_sha256"),
        listed(F.concat("formed", "revealed")).alias("spans"))
