"""Find personal data in texts.

Regular expressions propose spans, and a check of each kind confirms them:
address parts for IP addresses, the Luhn sum for payment cards, digit counts
for phone numbers, and the mod-97 sum for bank accounts (IBAN).  Words near a
span raise or lower its score.  Some looser patterns count only with such
support: a phone number without a country code needs a word like "phone"
before it.

Each pattern is written so that it never tries the same run of characters
twice, which keeps texts with very long runs of digits or letters cheap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import read_table
from adflow.llm.words import text_slices

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "local_phone")

# Score of a confirmed span, and the least score at which a span is reported.
KIND_SCORES = {"email": 0.9, "ip": 0.8, "card": 0.9, "phone": 0.8, "iban": 0.9, "local_phone": 0.3}
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
# Words that support a kind when they stand shortly before a span.
CONTEXT_WORDS = {
    "email": ("email", "e-mail", "mail", "contact", "correo"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
CONTEXT_WORDS["local_phone"] = CONTEXT_WORDS["phone"]

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])")
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def luhn_valid(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = "0246813579"
    values = [int(doubled[int(d)] if place % 2 else d) for place, d in enumerate(reversed(digits))]
    return sum(values) % 10 == 0


def iban_valid(text: str) -> bool:
    """The mod-97 check of bank account numbers."""
    text = text.replace(" ", "")
    moved = text[4:] + text[:4]
    return 15 <= len(text) <= 34 and int("".join(str(int(char, 36)) for char in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``: the local part is the run before it."""
    done = 0
    for match in _EMAIL_DOMAIN.finditer(text):
        at = match.start()
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at:
            yield start, match.end()
            done = match.end()


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield match.span()


def _digits(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        if 12 <= match.end() - match.start() <= 37:
            digits = _digits(match[0])
            if 12 <= len(digits) <= 19 and luhn_valid(digits):
                yield match.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            yield match.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in _IBAN.finditer(text) if iban_valid(match[0]))


def _local_phones(text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in _LOCAL_PHONE.finditer(text) if 7 <= len(_digits(match[0])) <= 12)


_FINDERS = {
    "email": _emails,
    "ip": _ips,
    "card": _cards,
    "phone": _phones,
    "iban": _ibans,
    "local_phone": _local_phones,
}


def _scored(text: str, start: int, end: int, kind: str) -> Span:
    near = text[max(0, start - CONTEXT_CHARS) : start].lower()
    supported = not set(CONTEXT_WORDS[kind]).isdisjoint(_WORD.findall(near))
    return Span(start, end, kind, min(1.0, KIND_SCORES[kind] + CONTEXT_SCORE * supported))


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """All personal data in a text, by start and then in the order of kinds.

    Spans of the base kinds may overlap, as an address and a card number can.
    Spans of the other kinds are reported only outside those.
    """
    found: list[Span] = []
    for kind in BASE_KINDS:
        found += [_scored(text, start, end, kind) for start, end in _FINDERS[kind](text)]
    for kind in KINDS[len(BASE_KINDS) :]:
        # Spans already found, by start; ``reach`` is the furthest end among those before a place.
        found.sort()
        place, reach, free = 0, 0, []
        for start, end in _FINDERS[kind](text):
            while place < len(found) and found[place].start < end:
                reach = max(reach, found[place].end)
                place += 1
            if reach <= start:
                free.append(_scored(text, start, end, kind))
        found += free
    found = [span for span in found if span.score >= min_score]
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


def personal_data(docs: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in each document: ``doc_id`` and ``spans``.

    A span has its kind, its start and end in characters (end exclusive) and
    its score.  Null and empty texts have no spans.
    """
    source = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{text_col}`"].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    fields = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [
                [span._asdict() for span in find_spans(text or "", min_score)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(pa.struct(fields)))}
            )

    return source.mapInArrow(
        run, f"doc_id {id_type}, spans array<struct<start: bigint, end: bigint, kind: string, score: double>>"
    )


def _listed(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    texts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(texts, ",")


def _of_kinds(*kinds: str):
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data of each document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    base = _of_kinds(*BASE_KINDS)
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
