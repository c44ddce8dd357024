"""Find secrets in texts, also inside nested encodings.

A worklist starts with the text itself. Every layer is scanned for secrets and for
encoded runs: URL escapes, Unicode escapes and base64, whose bytes may be compressed.
Base64 that is wrapped into lines is decoded as one run, besides its single lines.
Each run that decodes to text joins the worklist as a layer of its own, until nothing new
is found. Equal layers are scanned once, but all their places are kept. A secret in an
inner layer is reported at every place of its characters, or of its whole run, in the
original text. Compressed data is unpacked and scanned piece by piece, so memory doesn't
grow with what it unpacks to.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.corpus import batches_of, read_documents, rows

#: The kinds of secrets, in the order in which they are listed at the same place.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: A percent sign escaped any number of times stands as %25, %2525 and so on. All its levels are resolved at once.
_PERCENT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_ESCAPES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
#: The shortest secret has 14 characters (``token=`` and 8 more), which base64 writes as 19.
_SHORTEST_BASE64 = 19
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{19,}+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]++={0,2}")
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[A-Za-z0-9+/_-]++)++={0,2}")

_TO_HEX = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_TO_BASE64 = bytes(48 if b < 128 and (chr(b).isalnum() or chr(b) in "+/_-") else 32 for b in range(256))

#: Bytes unpacked at a time.
BLOCK = 1 << 20
#: The most characters in which a cut between two words is looked for. Without one, pieces overlap by a block.
LONGEST_PIECE = 16 << 20
#: Up to the last character that neither a secret nor an encoded run can hold.
_UP_TO_GAP = re.compile(r"""(?s:.*)[^A-Za-z0-9+/_.=:"'%\\\x20\r\n-]""")
_CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")

Span = tuple[str, int, int]
#: From a place in a layer to its place in the layer that holds it.
Where = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str, data: bytes) -> list[Span]:
    """Secrets written openly: kind, start and end, leftmost and without overlap per kind."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if b"0" * 32 in data.translate(_TO_HEX):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _unpacked(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """The contents of zlib or gzip data, a block at a time."""
    engine = zlib.decompressobj(wbits=47)
    for block in blocks:
        while block and not engine.eof:
            yield engine.decompress(block, BLOCK)
            block = engine.unconsumed_tail
    yield engine.flush()


def _contents(data: bytes) -> Iterator[bytes]:
    """The data in blocks, unpacked as often as it was compressed."""
    blocks: Iterator[bytes] = iter(())
    seen = set()
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        inner = filter(None, _unpacked(chain([data], blocks)))
        try:
            start, more = next(inner, b""), next(inner, b"")
        except zlib.error:
            break
        name = hashlib.sha256(start).digest()
        if name in seen:  # some archives contain themselves
            break
        seen.add(name)
        data, blocks = start, chain([more], inner) if more else iter(())
    return chain([data], blocks)


def _pieces(blocks: Iterator[bytes]) -> Iterator[str]:
    """The text in the blocks, cut only where no secret and no encoded run is cut in two.

    If a stretch is longer than the longest piece without such a place, its pieces overlap, which
    still shows each secret in one of them.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    held = ""
    for block in blocks:
        if gap := _UP_TO_GAP.match(held):
            yield gap[0]
            held = held[gap.end():]
        elif len(held) >= LONGEST_PIECE:
            yield held
            held = held[-BLOCK:]
        held += decoder.decode(block)
    yield held


def _base64_text(run: str) -> Iterator[str]:
    """The text that a base64 run holds, compressed or not, in pieces; none if it holds something else."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(run) % 4 == 1:
        return
    try:
        for text in _pieces(_contents(base64.b64decode(run + "=" * (-len(run) % 4)))):
            if not text.isprintable() and _CONTROL.search(text):
                return
            if text:
                yield text
    except (binascii.Error, zlib.error, UnicodeDecodeError):
        return


def _wrapped_base64(layer: str) -> Iterator[tuple[Iterator[str], tuple[int, int]]]:
    """Texts that base64 over several lines decodes to, and where they stand.

    The lines of a run are equally long, but for the last one and for the first, which may follow other
    text. A word on the line before or after can look like one of them, so the run is also tried without it.
    """
    for block in _LINES.finditer(layer):
        lines = [m.span() for m in _LINE.finditer(layer, *block.span())]
        sizes = [end - start for start, end in lines]
        first = 0
        while first < len(lines) - 1:
            width, last = max(sizes[first:first + 2]), first + 1
            while last + 1 < len(lines) and sizes[last] == width and sizes[last + 1] <= width:
                last += 1
            after = last
            for a, b in ((first, last), (first, last - 1), (first + 1, last), (first + 1, last - 1)):
                run = "".join(layer[start:end] for start, end in lines[a:b + 1])
                if a < b and len(run) >= _SHORTEST_BASE64 and (start := next(text := _base64_text(run), "")):
                    yield chain([start], text), (lines[a][0], lines[b][1])
                    after = b + 1
                    break
            first = after


def _resolved(escape: re.Match[str]) -> str:
    if escape[0][0] == "%":
        return bytes.fromhex("".join(_PERCENT.findall(escape[0]))).decode(errors="replace")
    return chr(int(escape[0][2:], 16))


def _without_escapes(text: str) -> tuple[str, Where]:
    """The text with its escapes resolved, and from where in ``text`` its characters come."""
    parts, starts, runs, last, size = [], [], [], 0, 0
    for m in _ESCAPES.finditer(text):
        decoded = _resolved(m)
        parts += text[last:m.start()], decoded
        size += m.start() - last
        starts.append(size)
        size += len(decoded)
        runs.append((size, *m.span()))
        last = m.end()

    def origin(at: int) -> tuple[int, int]:
        run = bisect_right(starts, at) - 1
        if run < 0:
            return at, at + 1
        size, start, end = runs[run]
        return (start, end) if at < size else (at - size + end, at - size + end + 1)

    return "".join([*parts, text[last:]]), lambda start, end: (origin(start)[0], origin(end - 1)[1])


def _at(span: tuple[int, int]) -> Where:
    return lambda start, end: span


_anywhere = _at((0, 1))


def _inner_layers(layer: str, data: bytes, exact: bool) -> Iterator[tuple[str, bool, Where]]:
    """The texts that a layer's encoded runs hold, whether places in them count, and where they stand.

    A secret inside base64 is reported at its whole run, so no places are kept below it.
    """
    if "%" in layer or "\\" in layer:
        if exact:
            resolved, where = _without_escapes(layer)
            yield resolved, True, where
        else:
            yield _ESCAPES.sub(_resolved, layer), False, _anywhere
    if b"0" * _SHORTEST_BASE64 in data.translate(_TO_BASE64):
        for m in _BASE64.finditer(layer):
            for text in _base64_text(m[0]):
                yield text, False, _at(m.span()) if exact else _anywhere
    if b"\n" in data and b"0" * _SHORTEST_BASE64 in data.translate(_TO_BASE64, b"\r\n"):
        for texts, span in _wrapped_base64(layer):
            for text in texts:
                yield text, False, _at(span) if exact else _anywhere


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The openly written secrets of a text, and those that only its inner layers show."""
    plain: list[Span] = []
    found: list[set[Span]] = []
    #: For each layer, the layers that hold it, and how its places map to theirs.
    outer: list[list[tuple[int, Where]]] = []
    numbers: dict[tuple[bytes, bool], int] = {}
    #: Layers still to be scanned, innermost last, each with the number of the layer that holds them.
    waiting: list[tuple[int, Iterator[tuple[str, bool, Where]]]] = [(-1, iter([(text, True, _anywhere)]))]
    while waiting:
        holder, layers = waiting[-1]
        if (new := next(layers, None)) is None:
            waiting.pop()
            continue
        layer, exact, where = new
        data = layer.encode(errors="replace")
        name = (hashlib.sha256(data).digest(), exact)
        if name not in numbers:
            numbers[name] = len(found)
            spans = plain_secrets(layer, data)
            if holder < 0:
                plain = spans
            found.append(set(spans) if exact else {(kind, 0, 1) for kind, *_ in spans})
            outer.append([])
            waiting.append((numbers[name], _inner_layers(layer, data, exact)))
        if holder >= 0:
            outer[numbers[name]].append((holder, where))
    work = [(at, span) for at, spans in enumerate(found) for span in spans]
    while work:
        at, (kind, start, end) = work.pop()
        for holder, where in outer[at]:
            span = (kind, *where(start, end))
            if span not in found[holder]:
                found[holder].add(span)
                work.append((holder, span))
    covered = [(start, end) for _, start, end in plain]
    return plain, [s for s in found[0].difference(plain) if not any(a <= s[1] and s[2] <= b for a, b in covered)]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2])))


_FOUND = pa.schema([("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()),
                    ("n_hex", pa.int64()), ("plain_spans", pa.string()), ("spans", pa.string())])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of open secrets by kind, and the spans without and with hidden ones.

    Spans are ``kind:start:end`` in characters, by start. A null or empty text has none;
    null ids and repeated rows stay as they are; other columns are left out.
    """
    def one(key: int | None, text: str | None) -> tuple:
        plain, hidden = find_secrets(text or "")
        return (key, *(sum(kind == k for kind, *_ in plain) for k in KINDS), _listed(plain), _listed(plain + hidden))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((one(*row) for row in rows(batches)), _FOUND)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        task, "doc_id long, n_assign long, n_access long, n_hex long, plain_spans string, spans string")


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, with a digest of those that are written openly."""
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
