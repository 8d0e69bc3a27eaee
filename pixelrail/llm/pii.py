"""Find and mask personal data.

Regular expressions propose spans, checksums confirm those kinds that carry one,
and words near a span raise or lower its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelrail.llm.rows import small_batches

#: Kinds in the order in which spans are listed. The first four need no context;
#: the others are reported from a score of MIN_SCORE.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")
MIN_SCORE = 0.5
#: Characters on either side of a span in which context words count.
CONTEXT_CHARS = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A start inside a run of digits can't match where the run's first digit didn't,
# so the look-behind only saves rescans of long runs.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"\bAKIA[A-Z0-9]{16}\b|(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9a-f]{16,31})(?![A-Za-z0-9])")

#: Words that make a kind likelier or less likely when they stand near a span.
CONTEXT = {
    "email": (r"mail|contact|write|reply", r"example"),
    "ip": (r"\bip\b|host|server|address|login", r"version|release|section"),
    "card": (r"card|visa|master|credit|payment|account", r"isbn|order|serial|tracking"),
    "phone": (r"phone|call|tel\b|mobile|fax|contact", r"score|version"),
    "iban": (r"iban|bank|account|transfer", r"serial|part no"),
    "ssn": (r"ssn|social|security|tax", r"part no|serial|order"),
    "secret": (r"token|secret|passw|api.?key|credential|access|auth", r"commit|checksum|sha|md5|digest|uuid"),
}
_CONTEXT = {kind: tuple(re.compile(words, re.I) for words in pair) for kind, pair in CONTEXT.items()}
#: Score of a confirmed span before its context counts.
_PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4, "secret": 0.4}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check used by payment cards: every second digit from the right counts double."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def mod97(code: str) -> bool:
    """The check of bank account numbers: moved and spelt as digits, the rest by 97 is 1."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Work outwards from each @, which costs no rescan of long words."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (c := text[start - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(map(_small, m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if 15 <= len(code := m[0].replace(" ", "")) <= 34 and mod97(code):
            yield "iban", *m.span()
    for m in _SSN.finditer(text):
        if m[0][:3] not in ("000", "666") and m[0] < "9" and m[0][4:6] != "00" and m[0][7:] != "0000":
            yield "ssn", *m.span()
    for m in _SECRET.finditer(text):
        if not m[0].isdigit():
            yield "secret", *m.span()


def find_spans(text: str | None) -> list[Span]:
    """Personal data in ``text``, by kind in the order of KINDS, then by start.

    Offsets count characters, ends are exclusive. Base kinds are always reported,
    whatever their score. Null and empty texts hold none."""
    found = []
    for kind, start, end in _proposals(text or ""):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        more, less = (bool(p.search(near)) for p in _CONTEXT[kind])
        score = min(1.0, max(0.0, _PRIOR[kind] + 0.3 * more - 0.3 * less + 0.5 * (kind == "secret" and text.startswith("AKIA", start))))
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append(Span(kind, start, end, score))
    return found


def _masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind; overlapping spans by that of the first."""
    parts, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            parts += [text[done : s.start], f"<{s.kind.upper()}>"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def pii_spans(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, score)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return small_batches(rows).mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>")


def mask_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind, as in ``<EMAIL>``.

    Texts without any, null and empty ones included, stay as they are."""
    at = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(at)]
            texts = [_masked(t, found) if (found := find_spans(t)) else t for t in texts]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return small_batches(docs).mapInArrow(mask, docs.schema)
