"""Remove long passages that occur more than once in a corpus.

The corpus is read as a de Bruijn graph whose edges are all windows of 35
consecutive words.  A passage that occurs twice is a path of edges that are
walked twice.  The graph is never built edge by edge:

1. Neighbouring windows that share their anchor, the 12-word sequence with the
   smallest hash, form one piece of path.  Each piece is one row with the hash
   of its words and its source coordinates.  Equal windows have equal anchors,
   so only pieces with the same anchor can hold the same window.
2. An anchor seen once is unique text and drops out.  An anchor that always
   lies in the same piece does not branch, and a join turns the whole piece
   into one repeated span.
3. Where an anchor branches, one example of each different piece is read again
   at its source coordinates and compared window by window.

The spans found are brought back to their documents, where overlapping spans
run together and their words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from adflow.llm.corpus import pack, read_table, saved, unpack
from adflow.llm.words import PLAIN, Words, find_words, ramp, text_slices, utf8_buffers

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
# Low bits of an ordering value that hold a position; the leftmost wins ties.
# A text column holds at most 2 GB, so no batch has more words.
_PLACE_BITS = 31


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span, result = 1, values
    while span * 2 <= width:
        result = np.minimum(result[:-span], result[span:])
        span *= 2
    rest = width - span
    return np.minimum(result[: len(result) - rest], result[rest:]) if rest else result


def path_pieces(words: Words, window: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of windows that share their anchor.

    ``first`` and ``last`` are the windows' first words, counted over all texts.
    """
    lengths = np.maximum(words.counts() - window + 1, 0)
    if not lengths.any():
        empty = np.zeros(0, np.int64)
        return {"row": empty, "first": empty, "last": empty, "anchor": empty, "path": empty}
    places = np.arange(len(words.hashes) - anchor + 1)
    anchors = words.sequence_hashes(places, places + anchor)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    chosen = _smallest((anchors & ~low) | places.astype(np.uint64), window - anchor + 1) & low
    rows = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.concatenate([np.arange(a, a + n) for a, n in zip(words.first[:-1].tolist(), lengths.tolist()) if n])
    chosen = chosen[starts].astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (rows[1:] != rows[:-1])
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(starts)) - 1
    first, last, place = starts[begins], starts[ends], chosen[begins]
    path = words.sequence_hashes(first, last + window) + (place - first).astype(np.uint64)
    return {
        "row": rows[begins],
        "first": first,
        "last": last,
        "anchor": anchors[place].view(np.int64),
        "path": path.view(np.int64),
    }


def _pieces(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(*utf8_buffers(batch.column("text")), PLAIN)
            found = path_pieces(words, window, anchor)
            offset = words.first[found["row"]]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_key": batch.column("doc_key").take(pa.array(found["row"])),
                    "anchor": pa.array(found["anchor"]),
                    "path": pa.array(found["path"]),
                    "first": pa.array((found["first"] - offset).astype(np.int32)),
                    "last": pa.array((found["last"] - offset).astype(np.int32)),
                }
            )

    return docs.mapInArrow(run, "doc_key bigint, anchor bigint, path bigint, first int, last int")


def _piece_windows(examples: DataFrame, window: int) -> DataFrame:
    """Hash every window of the example pieces attached to their documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.filter(pc.is_valid(batch.column("pieces")))
            words = find_words(*utf8_buffers(batch.column("text")), PLAIN)
            pieces = batch.column("pieces")
            rows = words.first[pc.list_parent_indices(pieces).to_numpy()]
            anchors, paths, times, first, last = (column.to_numpy() for column in pieces.flatten().flatten())
            counts = last - first + 1
            steps = ramp(counts)
            begins = np.repeat(rows + first, counts) + steps
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor": np.repeat(anchors, counts),
                    "path": np.repeat(paths, counts),
                    "times": np.repeat(times, counts),
                    "step": steps.astype(np.int32),
                    "window": words.sequence_hashes(begins, begins + window).view(np.int64),
                }
            )

    return examples.mapInArrow(run, "anchor bigint, path bigint, times bigint, step int, window bigint")


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Word ranges of documents that are covered by repeated windows.

    Takes ``doc_key`` and ``text``; returns ``doc_key`` and ``spans``, an array
    of ranges (``begin``, ``end``) that may overlap.
    """
    pieces = saved(_pieces(docs, window, anchor), "path-pieces")
    anchors = (
        pieces.groupBy("anchor")
        .agg(F.count("*").alias("times"), (F.min("path") == F.max("path")).alias("straight"))
        .where("times > 1")
        .drop("times")
    )
    # Joined from a table of their own, so that Spark can split the pieces of a very frequent anchor.
    anchors = saved(anchors, "repeated-anchors")
    repeated = saved(pieces.join(anchors, "anchor"), "repeated-pieces")
    straight = repeated.where("straight").select(
        "doc_key", F.struct(F.col("first").alias("begin"), (F.col("last") + window).alias("end")).alias("span")
    )
    branching = repeated.where("NOT straight")
    examples = (
        branching.groupBy("anchor", "path")
        .agg(F.count("*").alias("times"), F.min(F.struct("doc_key", "first", "last")).alias("at"))
        .groupBy("at.doc_key")
        .agg(F.collect_list(F.struct("anchor", "path", "times", "at.first", "at.last")).alias("pieces"))
    )
    windows = saved(
        _piece_windows(docs.join(examples, "doc_key", "left").select("text", "pieces"), window), "branch-windows"
    )
    shared = windows.groupBy("anchor", "window").agg(F.sum("times").alias("all_times")).where("all_times > 1")
    steps = (
        windows.join(shared, ["anchor", "window"]).groupBy("anchor", "path").agg(F.collect_set("step").alias("steps"))
    )
    partial = branching.join(saved(steps, "branch-steps"), ["anchor", "path"]).select(
        "doc_key",
        F.explode(
            F.transform(
                "steps",
                lambda step: F.struct(
                    (F.col("first") + step).alias("begin"), (F.col("first") + step + window).alias("end")
                ),
            )
        ).alias("span"),
    )
    return straight.unionByName(partial).groupBy("doc_key").agg(F.collect_set("span").alias("spans"))


def _cut(docs: DataFrame) -> DataFrame:
    """Remove the words inside ``spans``; texts without any keep their spacing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, totals, removed = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = (text or "").encode().split()
                gone = 0
                if spans:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [span["begin"] for span in spans], 1)
                    np.add.at(edges, [span["end"] for span in spans], -1)
                    keep = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
                    gone = len(words) - len(keep)
                    text = b" ".join([words[place] for place in keep]).decode()
                texts.append(text)
                totals.append(len(words))
                removed.append(gone)
            values = {
                "text": pa.array(texts, pa.string()),
                "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
            }
            names = [name for name in batch.schema.names if name != "spans"] + ["n_words", "n_removed"]
            yield pa.RecordBatch.from_arrays(
                [values[name] if name in values else batch.column(name) for name in names], names
            )

    schema = docs.drop("spans").schema.add("n_words", LongType()).add("n_removed", LongType())
    return docs.mapInArrow(run, schema)


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Key each row by its id and text, so that rows that repeat an id stay apart."""
    keyed = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select("doc_key", "text"), window, min(ANCHOR_WORDS, window))
    return _cut(keyed.join(spans, "doc_key", "left").drop("doc_key"))


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a window of words that also starts elsewhere.

    All occurrences go, also those inside one document.  Documents keep all
    their columns.  In a changed text the remaining words are joined by one
    space; other texts stay as they are, null included.  A repeated row is a
    repeated passage.
    """
    return unpack(_without_repeats(pack(docs, id_col, text_col), window), docs, id_col, text_col)


def _joined_words(text):
    """Words of a text joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many were removed, and a digest of those that stayed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _without_repeats(docs, WINDOW_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2(_joined_words(F.col("text")), 256).alias("kept_sha256")
    )
