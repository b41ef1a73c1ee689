"""Remove lines that many documents repeat, with levelled runs of line hashes.

A corpus arrives in batches.  Each batch leaves a sorted run: one row per line
key with the number of documents that hold it and the largest of their ids.
Before a batch is stored it is anti-joined with the runs, and keys about which
they already say enough are left out: a line known to be common is not stored
again for documents that would lose it anyway.  When a level has collected
enough runs they are merged into one run of the next level, so a line key is
rewritten only a few times however many batches come.  A document's lines are
then joined with the runs, and lines that are common elsewhere are dropped.

Runs are tables divided into buckets by key and sorted within them, so joining
a batch with a run is a merge that moves no row of the run.

A line's key is the line without white space at both ends and with A-Z
lower-cased.  Short lines are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from adflow.llm.corpus import pack, read_table, saved, saved_sorted, unpack
from adflow.llm.words import text_slices
from adflow.session import fresh_path

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3
# Runs of one level that are merged into a run of the next.
RUNS_PER_LEVEL = 4


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The hash that equal lines share; None for a line too short to count."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class Run(NamedTuple):
    """One sorted run: its folder, and its rows read as a table of buckets."""

    path: str
    rows: DataFrame


class LineRuns:
    """Document counts of line keys, kept as sorted runs on several levels.

    A key's counts over all runs reach ``min_documents`` exactly if that many
    documents hold it, in whatever order batches come; counts beyond that may
    be too low.
    """

    def __init__(self, min_documents: int = MIN_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self.levels: list[list[Run]] = [[]]

    def runs(self) -> list[Run]:
        """All runs, those of the highest level first."""
        return [run for level in reversed(self.levels) for run in level]

    def add(self, keys: DataFrame) -> None:
        """Add one batch: rows of ``doc_id`` and ``key``, distinct per document."""
        counts = keys.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
        for run in self.runs():
            known = run.rows.where(F.col("docs") >= self.min_documents).select("key", F.col("last").alias("known_last"))
            # A later document takes over as the keeper, so its row is needed.
            settled = (counts["key"] == known["key"]) & (counts["last"] <= known["known_last"])
            counts = counts.join(known, settled, "left_anti")
        self._store(0, counts)

    def _store(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = fresh_path(run.sparkSession, f"line-run-{level}")
        self.levels[level].append(Run(path, saved_sorted(run, path, "key")))
        if len(self.levels[level]) >= self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._store(level + 1, merge_runs(full))

    def common(self) -> DataFrame | None:
        """Keys that enough documents hold, with the largest of their ids."""
        runs = self.runs()
        return merge_runs(runs).where(F.col("docs") >= self.min_documents) if runs else None


def merge_runs(runs: list[Run]) -> DataFrame:
    """The counts of several runs in one, from a single scan of their folders.

    The folders are read as plain files, not as buckets: adaptive execution can
    then split a key that most lines share when they are joined with the result.
    """
    first = runs[0].rows
    every = first.sparkSession.read.schema(first.schema).parquet(*[run.path for run in runs])
    if len(runs) == 1:
        return every
    return every.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def document_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """``doc_id`` and ``key`` of every line long enough to count, once per document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owners, keys = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = {line_key(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}
                owners += [row] * len(found)
                keys += found
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").take(pa.array(owners, pa.int64())), "key": pa.array(keys, pa.binary())}
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, key binary")


def _drop_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Cut the lines whose keys are in ``dropped`` and count lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, totals, drops = [], [], []
            for text, dropped in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
                total = (text or "").count("\n") + 1
                kept = total
                if dropped:
                    gone = set(dropped)
                    lines = [line for line in text.encode().split(b"\n") if line_key(line, min_chars) not in gone]
                    text, kept = b"\n".join(lines).decode(), len(lines)
                texts.append(text)
                totals.append(total)
                drops.append(total - kept)
            values = {
                "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(totals, pa.int64()),
                "n_dropped": pa.array(drops, pa.int64()),
            }
            names = [name for name in batch.schema.names if name != "dropped"] + ["n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays(
                [values[name] if name in values else batch.column(name) for name in names], names
            )

    schema = docs.drop("dropped").schema.add("n_lines", LongType()).add("n_dropped", LongType())
    return docs.mapInArrow(run, schema)


def _without_common_lines(docs: DataFrame, min_documents: int, min_chars: int, batches: int) -> DataFrame:
    lines = saved(
        document_lines(docs, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")),
        "document-lines",
    )
    runs = LineRuns(min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    common = runs.common()
    dropped = (
        lines.join(common, "key")
        .where(F.col("doc_id") < F.col("last"))
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("dropped"))
    )
    return _drop_lines(docs.join(dropped, "doc_id", "left"), min_chars)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_LINE_CHARS,
    batches: int = RUNS_PER_LEVEL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines that at least ``min_documents`` documents hold, except in one.

    The document with the largest id keeps its lines, repeats included.  All
    documents are returned with all their columns; a text may become empty.
    Null texts stay null.  Rows that repeat an id count as documents of their
    own and keep or lose a line together; rows without an id keep all lines.
    """
    cleaned = _without_common_lines(pack(docs, id_col, text_col), min_documents, min_chars, batches)
    return unpack(cleaned, docs, id_col, text_col)


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many were dropped, and a digest of what stayed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = _without_common_lines(docs, MIN_DOCUMENTS, MIN_LINE_CHARS, RUNS_PER_LEVEL)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
