"""Find passwords, access keys and other secrets in texts.

Three patterns name the usual forms: a value assigned to a word like
``password``, access key ids and long hexadecimal strings.  Secrets without
such a form are found by their randomness, in three steps:

1. The encoding of a long string is inferred: the smallest known alphabet that
   holds all of its characters.
2. A battery of tests asks whether the string could be random in this
   alphabet: a chi-squared test of equal frequencies, a runs test and the
   correlation of neighbours.  Strings that fail, such as counters and rows of
   one character, are ordinary.
3. Short words may look random by chance, so a string also needs evidence
   against being ordinary text: how much likelier its characters are under
   equal frequencies than under those of the whole corpus.  This ratio grows
   with the length of a secret.  As its mean over ordinary strings is at most
   one, it is an e-value, and the e-value form of the Benjamini-Hochberg rule
   bounds the share of false findings among all findings of the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import read_table, saved
from adflow.llm.words import text_slices, utf8_buffers

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = BASE_KINDS + ("random",)

_NAMED = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"),
}
MIN_ASSIGNED = 6

_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# From the smallest alphabet to the largest, so that the first match is the tightest.
ALPHABETS = (
    digits,
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_lowercase,
    ascii_uppercase,
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_uppercase + digits,
    ascii_uppercase + ascii_lowercase,
    ascii_uppercase + ascii_lowercase + digits,
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
    ascii_uppercase + ascii_lowercase + digits + "+/-_=",
)

# Share of truly random strings that the battery may reject.
BATTERY_LEVEL = 0.001
# Highest expected share of false findings among all findings.
FALSE_SHARE = 0.01
# Evidence is compared in steps of a tenth, up to this many natural units.
MAX_EVIDENCE = 100.0


@cache
def _places(alphabet: str) -> np.ndarray:
    """The place of each byte in an alphabet, or -1."""
    places = np.full(128, -1)
    places[list(alphabet.encode())] = np.arange(len(alphabet))
    return places


def infer_encoding(string: str) -> str:
    """The smallest known alphabet that holds all characters; padding does not count."""
    used = set(string.rstrip("=")) or {"="}
    return next(alphabet for alphabet in ALPHABETS if used <= set(alphabet))


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _uniformity(values: np.ndarray, size: int) -> float:
    """Chi-squared test that all symbols are equally frequent.

    Strings are short for their alphabets, so the statistic is taken as a
    multiple of a chi-squared variable with its exact mean and variance, and
    its cube root as normal.
    """
    n = len(values)
    statistic = max(size / n * float((np.bincount(values, minlength=size) ** 2).sum()) - n, 0.0)
    mean, variance = size - 1, 2 * (size - 1) * (n - 1) / n
    freedom = 2 * mean**2 / variance
    spread = 2 / (9 * freedom)
    return _upper_tail(((statistic / mean) ** (1 / 3) - (1 - spread)) / math.sqrt(spread))


def _runs(values: np.ndarray, size: int) -> float:
    """Runs test: how often the string changes between the halves of the alphabet."""
    high = values * 2 >= size
    above = int(high.sum())
    below = len(values) - above
    if not above or not below:
        return 2.0 ** (1 - len(values))
    n = above + below
    mean = 1 + 2 * above * below / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    return min(1.0, 2 * _upper_tail(abs(runs - mean) / math.sqrt(variance))) if variance > 0 else 1.0


def _serial(values: np.ndarray, size: int) -> float:
    """Correlation of neighbouring symbols, as places in the alphabet."""
    centred = values - values.mean()
    power = float(centred @ centred)
    if power == 0:
        return 0.0
    return min(1.0, 2 * _upper_tail(abs(float(centred[1:] @ centred[:-1])) / power * math.sqrt(len(values))))


def randomness(string: str, alphabet: str) -> float:
    """Combined p-value (Fisher) of the three tests; small for strings that are not random."""
    values = _places(alphabet)[list(string.encode())]
    values = values[values >= 0]
    if len(values) < 2:
        return 0.0
    tests = [test(values, len(alphabet)) for test in (_uniformity, _runs, _serial)]
    half = -sum(math.log(max(p, 1e-300)) for p in tests)
    return math.exp(-half) * (1 + half + half * half / 2)


def evidence(string: str, alphabet: str, frequencies: np.ndarray) -> float:
    """Log of the string's likelihood under equal frequencies over that under the corpus's."""
    own = frequencies[list(alphabet.encode())]
    values = _places(alphabet)[list(string.encode())]
    values = values[values >= 0]
    return float(-len(values) * math.log(len(alphabet)) - np.log(own / own.sum())[values].sum())


def named_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the three patterns as start, end and kind; different kinds may overlap."""
    found = []
    for kind, pattern in _NAMED.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= MIN_ASSIGNED:
                found.append((match.start(), match.end(), kind))
    return found


def candidates(text: str, named: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Long strings outside the named spans."""
    done = 0
    for start, end, _ in [*sorted(named), (len(text), len(text), "")]:
        if start > done:
            yield from (match.span() for match in _STRING.finditer(text, done, start))
        done = max(done, end)


def byte_frequencies(docs: DataFrame) -> np.ndarray:
    """How often each ASCII character occurs in the column ``text``, at least once each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in text_slices(batches):
            total += np.bincount(utf8_buffers(batch.column("text"))[1], minlength=256)
        yield pa.RecordBatch.from_pydict({"byte": np.arange(128), "count": total[:128]})

    counts = docs.select("text").mapInArrow(count, "byte bigint, count bigint").groupBy("byte").agg(F.sum("count"))
    frequencies = np.ones(128)
    for byte, number in counts.collect():
        frequencies[byte] += number
    return frequencies


def least_evidence(tested: DataFrame, false_share: float) -> float:
    """The evidence from which strings count as secrets, by the e-value Benjamini-Hochberg rule.

    With m strings tested, the r strings with the most evidence are accepted
    for the largest r whose weakest member has an e-value of at least
    m / (r * false_share).  Only the number of strings per tenth of evidence
    reaches the driver.
    """
    steps = tested.groupBy(F.floor(F.col("evidence") * 10).alias("step")).agg(F.count("*").alias("strings"))
    counts = sorted(steps.collect(), reverse=True)
    tested_strings, accepted, least = sum(row["strings"] for row in counts), 0, math.inf
    for row in counts:
        accepted += row["strings"]
        if row["step"] / 10 >= math.log(tested_strings / (accepted * false_share)):
            least = row["step"] / 10
    return least


def find_secrets(
    docs: DataFrame, false_share: float = FALSE_SHARE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of secrets in each document: ``doc_id`` and ``spans``.

    A span has its start and end in characters (end exclusive), its kind and,
    for the kind ``random``, its evidence.  Spans are ordered by start and then
    by kind.  Null and empty texts have no spans.  Repeated rows are separate
    documents: each gets its own row, and their strings count each time.
    """
    source = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{text_col}`"].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    frequencies = byte_frequencies(source)
    fields = [("start", pa.int64()), ("place", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("evidence", pa.float64())]

    def spans(text: str) -> list[dict]:
        named = named_spans(text)
        rows = [(start, KINDS.index(kind), end, kind, None) for start, end, kind in named]
        for start, end in candidates(text, named):
            string = text[start:end]
            alphabet = infer_encoding(string)
            found = min(evidence(string, alphabet, frequencies), MAX_EVIDENCE)
            if found > 0 and randomness(string, alphabet) < BATTERY_LEVEL:
                found = 0.0
            rows.append((start, KINDS.index("random"), end, "random", max(found, 0.0)))
        return [dict(zip([name for name, _ in fields], row)) for row in sorted(rows)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [spans(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "spans": pa.array(found, pa.list_(pa.struct(fields)))}
            )

    span_type = "array<struct<start: bigint, place: bigint, end: bigint, kind: string, evidence: double>>"
    scanned = saved(source.mapInArrow(run, f"doc_id {id_type}, spans {span_type}"), "secret-candidates")
    tested = scanned.select(F.explode("spans").alias("span")).where("span.kind = 'random'").select("span.evidence")
    least = least_evidence(tested, false_share)
    kept = F.filter("spans", lambda span: span["evidence"].isNull() | (span["evidence"] >= least))
    return scanned.select(
        "doc_id", F.transform(kept, lambda span: span.dropFields("place")).alias("spans")
    )


def _listed(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    texts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(texts, ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of each document."""

    def of(*kinds: str):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
