"""Find and remove benchmark passages in training documents.

A benchmark item is cut into windows of 13 consecutive words; an item with
fewer words is one window.  The hashes of all windows fit in memory and are
sent to every task.  Tasks hash the windows of their documents in the same
way, look them up, and compare the words of each hit before it counts.

The item table may outgrow one broadcast.  It is therefore taken in slices of
bounded size; documents are scanned once per slice, and the hits add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import pack, read_table, saved, unpack
from adflow.llm.words import ALPHANUMERIC, Words, find_words, ramp, text_slices, utf8_buffers

WINDOW_WORDS = 13
# A document is contaminated from this share of benchmark words on.
CONTAMINATED_SHARE = 1 / 20
# Benchmark text sent to the tasks at once; its windows take about six times as many bytes.
SLICE_CHARS = 8_000_000
_FILTER_BITS = 20


def _sequence(words: Words, begin: int, size: int) -> bytes:
    data = words.data
    spans = zip(words.starts[begin : begin + size].tolist(), words.ends[begin : begin + size].tolist())
    return b" ".join([data[low:high].tobytes().lower() for low, high in spans])


class ItemWindows:
    """All windows of a slice of benchmark items, ready for look-up.

    Kept are the items' texts, the bounds of their words and, for each size of
    window, the sorted hashes with the first word of each.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = [item_id for item_id, _ in items]
        self.words = find_words(*utf8_buffers(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC)
        sizes = np.minimum(self.words.counts(), window)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            chosen = np.flatnonzero(sizes == size)
            counts = self.words.counts()[chosen] - size + 1
            begins = np.repeat(self.words.first[chosen], counts) + ramp(counts)
            hashes = self.words.sequence_hashes(begins, begins + size)
            order = np.argsort(hashes, kind="stable")
            self.windows[size] = hashes[order], begins[order].astype(np.int32)
        self._known: dict[tuple[int, bytes], set[str]] = {}

    def _items_of(self, sequence: bytes, size: int, hash_: np.uint64) -> set[str]:
        """The items that hold these very words; remembered, since hits repeat."""
        key = (size, sequence)
        if key not in self._known:
            hashes, begins = self.windows[size]
            low, high = np.searchsorted(hashes, hash_, "left"), np.searchsorted(hashes, hash_, "right")
            same = [begin for begin in begins[low:high].tolist() if _sequence(self.words, begin, size) == sequence]
            owners = np.searchsorted(self.words.first, same, "right") - 1
            self._known[key] = {self.ids[owner] for owner in owners.tolist()}
        return self._known[key]

    def lookup(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, size and items of every window of the texts that an item has too."""
        for size, (known, _) in self.windows.items():
            begins, hashes = words.windows(size)
            if len(begins) == 0:
                continue
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[known >> np.uint64(64 - _FILTER_BITS)] = True
            picked = np.flatnonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
            places = np.minimum(np.searchsorted(known, hashes[picked]), len(known) - 1)
            picked = picked[known[places] == hashes[picked]]
            for begin, hash_ in zip(begins[picked].tolist(), hashes[picked]):
                items = self._items_of(_sequence(words, begin, size), size, hash_)
                if items:
                    yield begin, size, items


def _benchmark_slices(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    rows = benchmark.select(
        F.coalesce(benchmark[f"`{id_col}`"].cast("string"), F.lit("")), benchmark[f"`{text_col}`"]
    ).where(benchmark[f"`{text_col}`"].isNotNull())
    part, chars = [], 0
    for item_id, text in rows.toLocalIterator():
        part.append((item_id, text))
        chars += len(text)
        if chars >= SLICE_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def _scan(docs: DataFrame, windows: ItemWindows) -> DataFrame:
    """Add the hits of one slice of items to packed documents.

    ``hits`` lists the indexes of hit words, ``items`` the items behind them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches):
            words = find_words(*utf8_buffers(batch.column("text")), ALPHANUMERIC)
            hits = [set(old or ()) for old in batch.column("hits").to_pylist()]
            items = [set(old or ()) for old in batch.column("items").to_pylist()]
            for begin, size, found in known.lookup(words):
                row = int(np.searchsorted(words.first, begin, "right")) - 1
                local = begin - int(words.first[row])
                hits[row].update(range(local, local + size))
                items[row].update(found)
            values = {
                "n_words": pa.array(words.counts(), pa.int64()),
                "hits": pa.array([sorted(row) for row in hits], pa.list_(pa.int32())),
                "items": pa.array([sorted(row) for row in items], pa.list_(pa.string())),
            }
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([values.get(name, batch.column(name)) for name in names], names)

    return docs.mapInArrow(run, docs.schema)


def _scanned(docs: DataFrame, benchmark: DataFrame, window: int, item_col: str, item_text_col: str) -> DataFrame:
    docs = docs.withColumns(
        {
            "n_words": F.lit(0).cast("bigint"),
            "hits": F.lit(None).cast("array<int>"),
            "items": F.lit(None).cast("array<string>"),
        }
    )
    scans = 0
    for items in _benchmark_slices(benchmark, item_col, item_text_col):
        if scans:
            docs = saved(docs, "benchmark-hits")
        docs = _scan(docs, ItemWindows(items, window))
        scans += 1
    return docs if scans else _scan(docs, ItemWindows([], window))


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark words in each document: ``doc_id``, ``n_words``, ``hits``, ``items``.

    ``hits`` holds the indexes of all words inside an occurrence of an item's
    window, ``items`` the ids of those items as sorted text.  Null and empty
    texts have no words and no hits; items without words match nothing.
    """
    source = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{text_col}`"].alias("text"))
    return _scanned(source, benchmark, window, item_col, item_text_col).drop("text")


def is_contaminated(share: float = CONTAMINATED_SHARE):
    """Whether benchmark words make up at least ``share`` of a document."""
    hit = F.coalesce(F.size("hits"), F.lit(0))
    return (hit > 0) & (hit * round(1 / share) >= F.col("n_words"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    share: float = CONTAMINATED_SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the documents that are not contaminated, with all their columns."""
    scanned = _scanned(pack(docs, id_col, text_col), benchmark, window, "item_id", "text")
    return unpack(scanned.where(~is_contaminated(share)), docs, id_col, text_col)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
