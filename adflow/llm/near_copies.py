"""Find documents that are near copies of each other: an exact Jaccard join.

A document is the set of its 5-word shingles.  Two documents link when they
share at least 80 % of their joint set, and linked documents form groups.

Candidates come from prefixes of token combinations:

* All shingles have one global order: rare ones first, by hash, then frequent
  ones, by hash.  If two sets are similar, they share something early on.
* A rare shingle is indexed alone.  The prefix is just long enough that two
  similar sets cannot avoid sharing one of its shingles.
* A set with too few rare shingles extends its prefix into the frequent ones,
  which are indexed as combinations of two neighbours in the order.  A missing
  shingle breaks at most two of them, so the extension is twice as long.

Passages that many documents quote are frequent and come last, so documents
that share nothing else never meet.  Candidate pairs are first compared by
short bitmaps of their sets: every bit in which two bitmaps differ proves a
shingle that only one set has.  Pairs that could still be similar are verified
on the whole sets.

Inside a large group of near copies not all pairs are needed: members are
first compared with the one that has fewest shingles of its own.  Only members
that are still in different groups afterwards are compared with each other.

Frequency is first counted on the early part of each set, which is enough for
most documents.  Where many documents still meet without being similar, they
share a passage whose shingles were taken for rare.  Their whole sets are then
counted, and these documents are indexed anew.  Two similar documents that meet
only in such places are both indexed anew, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import pack, read_table, saved, unpack
from adflow.llm.words import FOLDED, find_words, mix, text_slices, utf8_buffers

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Shingles in more documents than this are frequent.  The limit rises with the
# corpus where the frequent ones would otherwise outgrow a task's memory.
FREQUENT_DOCUMENTS = 16
MAX_FREQUENT = 1_000_000
# Share of each set, in percent beyond the prefix itself, whose frequency is counted.
COUNTED_EXTRA_PERCENT = 5
# Up to this many document keys are sent to all tasks instead of shuffling texts.
MAX_BROADCAST_KEYS = 2_000_000
# Where members would be compared with more others than this on average, they
# are indexed anew by the counts of their whole sets.
CROWDED = 32
_FILTER_BITS = 20
BITMAP_BITS = 1024


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle is one shingle; one without words
    has none.
    """
    words = find_words(*utf8_buffers(column), FOLDED)
    counts = words.counts()
    _, hashes = words.windows(size)
    stops = np.cumsum(np.maximum(counts - size + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = dict(zip(short.tolist(), words.sequence_hashes(words.first[short], words.first[short + 1])))
    sets, begin = [], 0
    for row, stop in enumerate(stops.tolist()):
        sets.append(np.array([whole[row]], np.uint64) if row in whole else np.unique(hashes[begin:stop]))
        begin = stop
    return sets


def may_miss(size: int, percent: int) -> int:
    """Most shingles of a set that a similar set can lack."""
    return size - -(-percent * size // 100)


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """What a set is indexed by, and how many of its rare shingles that uses.

    ``tokens`` is the sorted set, ``frequent`` marks its frequent members.  The
    lowest bit of a signature tells combinations from single shingles.
    """
    single = np.uint64(1)
    rare = tokens[~frequent]
    missing = may_miss(len(tokens), percent)
    if len(rare) > missing:
        return rare[: missing + 1] & ~single, missing + 1
    common = tokens[frequent]
    pairs = 2 * (100 - percent) * len(tokens) // 100 - 2 * len(rare) + 1
    left, right = common[:-1][:pairs], common[1:][:pairs]
    return np.concatenate([rare & ~single, mix(mix(left) + right) | single]), len(rare)


class FrequentTokens:
    """The frequent shingles, for quick look-up in a task."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = np.sort(tokens)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.tokens >> np.uint64(64 - _FILTER_BITS)] = True

    def mark(self, tokens: np.ndarray) -> np.ndarray:
        found = self.maybe[tokens >> np.uint64(64 - _FILTER_BITS)]
        places = np.flatnonzero(found)
        if len(places):
            at = np.minimum(np.searchsorted(self.tokens, tokens[places]), len(self.tokens) - 1)
            found[places] = self.tokens[at] == tokens[places]
        return found


def _frequent_tokens(docs: DataFrame, percent: int, whole: bool = False) -> FrequentTokens:
    """Count shingles and keep the frequent ones.

    Counted are those in the early part of each set, or in ``whole`` sets.
    """

    def counted(size: int) -> int:
        return size if whole else may_miss(size, percent) + 1 + COUNTED_EXTRA_PERCENT * size // 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            parts = [tokens[: counted(len(tokens))] for tokens in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"token": pa.array(np.concatenate(parts).view(np.int64))})

    counts = (
        docs.select("text")
        .mapInArrow(run, "token bigint")
        .groupBy("token")
        .count()
        .where(F.col("count") > FREQUENT_DOCUMENTS)
    )
    counts = saved(counts, "frequent-shingles")
    sizes = counts.groupBy(F.floor(F.log2("count")).alias("power")).count().collect()
    kept, least = 0, FREQUENT_DOCUMENTS
    for power, number in sorted(((row["power"], row["count"]) for row in sizes), reverse=True):
        if kept + number > MAX_FREQUENT:
            least = 2 ** (power + 1) - 1
            break
        kept += number
    rows = counts.where(F.col("count") > least).select("token").toPandas()
    return FrequentTokens(rows["token"].to_numpy(np.int64).view(np.uint64))


def _indexed_sets(docs: DataFrame, frequent: FrequentTokens, percent: int) -> DataFrame:
    """One row per document: its set's hash ``node``, size and signatures."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches):
            nodes, sizes, own, indexed, bitmaps = [], [], [], [], []
            for tokens in shingle_sets(batch.column("text")):
                found, rare = signatures(tokens, known.mark(tokens), percent)
                total = np.bitwise_xor.reduce(mix(tokens)) if len(tokens) else np.uint64(0)
                nodes.append(np.uint64(total))
                sizes.append(len(tokens))
                own.append(rare)
                indexed.append(found)
                bits = np.zeros(BITMAP_BITS, bool)
                bits[tokens & np.uint64(BITMAP_BITS - 1)] = True
                bitmaps.append(np.packbits(bits).view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(found) for found in indexed])]).astype(np.int32)
            flat = pa.array(np.concatenate(indexed).astype(np.uint64).view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "doc_key": batch.column("doc_key"),
                    "node": pa.array(np.array(nodes, np.uint64).view(np.int64)),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "own": pa.array(own, pa.int32()),
                    "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
                    "signatures": pa.ListArray.from_arrays(pa.array(bounds), flat),
                }
            )

    schema = (
        f"doc_id {id_type}, doc_key bigint, node bigint, n_shingles bigint, own int, bitmap array<bigint>,"
        " signatures array<bigint>"
    )
    return docs.select("doc_id", "doc_key", "text").mapInArrow(run, schema)


def _shared_signatures(sets: DataFrame) -> DataFrame:
    """Groups of sets that share signatures: ``cluster``, ``node``, ``combined``, ``n_shingles``, ``own``.

    Near copies share many signatures, each with the same members.  Such
    signatures are one cluster, named by the hash of its members.  ``combined``
    is 1 where all of them are combinations.
    """
    rows = sets.select("node", F.explode("signatures").alias("signature"))
    useful = rows.groupBy("signature").count().where("count > 1").select("signature")
    members = saved(rows.join(useful, "signature").distinct(), "shared-signatures")
    names = members.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("node")).alias("cluster"), F.count("*").alias("members")
    )
    clusters = (
        members.join(names.where("members > 1"), "signature")
        .groupBy("cluster", "node")
        .agg(F.min(F.col("signature").bitwiseAND(1)).alias("combined"))
    )
    sizes = sets.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"), F.max("own").alias("own"))
    return saved(clusters.join(sizes, "node"), "clusters")


def _bitmaps_agree(percent: int) -> Column:
    """Whether the bitmaps of two sets, ``a_`` and ``b_``, differ in no more bits than similar sets can."""
    words = [F.bit_count(F.col("a_bitmap")[at].bitwiseXOR(F.col("b_bitmap")[at])) for at in range(BITMAP_BITS // 64)]
    # Of sets with a similarity of t, at most (1 - t) / (1 + t) of all shingles are unshared.
    total = F.col("a_n_shingles") + F.col("b_n_shingles")
    return sum(words[1:], words[0]) * (100 + percent) <= total * (100 - percent)


def _bitmaps(sets: DataFrame) -> DataFrame:
    return sets.groupBy("node").agg(F.min(F.struct("n_shingles", "bitmap")).alias("of")).select("node", "of.*")


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose bitmaps differ in more bits than similar sets can."""
    one, other = (
        _bitmaps(sets).select(
            F.col("node").alias(side), *[F.col(name).alias(f"{side}_{name}") for name in ("n_shingles", "bitmap")]
        )
        for side in ("a", "b")
    )
    return pairs.join(one, "a").join(other, "b").where(_bitmaps_agree(percent)).select("a", "b")


def _texts_of(docs: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """One document for each of some nodes, with its ``node``.

    Rows that repeat a whole document all come along; their sets are the same.
    """
    keys = saved(
        sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_key").alias("doc_key")), "candidate-keys"
    )
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return docs.join(keys, "doc_key")


def _sets_of(docs: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole shingle sets of some nodes, each read from one of its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens = [found.tobytes() for found in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "tokens": pa.array(tokens, pa.binary())})

    texts = _texts_of(docs, sets, nodes).select("node", "text")
    return saved(texts.mapInArrow(run, "node bigint, tokens binary"), "candidate-sets")


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""
    pairs = saved(pairs, "plausible-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    tokens = _sets_of(docs, sets, nodes)
    left = tokens.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens"))
    right = tokens.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "a_tokens"):
            similar = []
            for one, other in zip(batch.column("a_tokens"), batch.column("b_tokens")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = np.concatenate([one, other])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return saved(pairs.join(left, "a").join(right, "b").mapInArrow(run, "a bigint, b bigint"), "near-copy-links")


def connected(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node`` and its smallest reachable ``component``.

    Each round hands the smallest label on to neighbours and then lets every
    node take over the label of its own label, so chains shrink by half.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    edges = saved(both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other"))), "links")
    labels = saved(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        )
        better = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = saved(
            better.join(jump, "component", "left").select(
                "node", "old", F.least("component", F.coalesce("next", "component")).alias("component")
            ),
            "components",
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two members of a cluster can be similar, by their counts.

    Sets that meet in a combination have all their rare shingles indexed.  If
    they share one, they meet there too; if not, they share at most the
    frequent shingles of the one that has fewer of them.
    """
    size_a, size_b, own_a, own_b = (F.col(f"{side}{name}") for name in ("n_shingles", "own") for side in (a, b))
    similar_size = (size_a * 100 >= size_b * percent) & (size_b * 100 >= size_a * percent)
    shared = F.least(size_a - own_a, size_b - own_b)
    enough_shared = shared * 100 >= (size_a + size_b - shared) * percent
    return similar_size & ((F.col("combined") == 0) | enough_shared)


def _centre_links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each cluster and its centre."""
    centres = clusters.groupBy("cluster").agg(F.min(F.struct("own", "node", "n_shingles")).alias("centre"))
    pairs = (
        clusters.join(centres, "cluster")
        .where((F.col("node") != F.col("centre.node")) & _may_link("", "centre.", percent))
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        .distinct()
    )
    return _links(docs, sets, _plausible(pairs, sets, percent), percent)


def _open_clusters(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Members of clusters that links have not joined, with their ``component``.

    ``crowded`` marks clusters with many members left to compare.
    """
    labelled = clusters.join(connected(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    parts = labelled.groupBy("cluster", "component").agg(F.count("*").cast("double").alias("members"))
    left = F.sum("members") - F.sum(F.col("members") ** 2) / F.sum("members")
    found = parts.groupBy("cluster").agg(F.count("*").alias("parts"), (left > CROWDED).alias("crowded"))
    return saved(labelled.join(found.where("parts > 1").drop("parts"), "cluster"), "open-clusters")


def _member_links(docs: DataFrame, sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between members of a cluster that are in different components.

    The bitmaps are part of the join's condition, so that only pairs that could
    be similar leave it.
    """
    members = members.join(_bitmaps(sets).select("node", "bitmap"), "node")
    one, other = (
        members.select(
            "cluster",
            "combined",
            *[F.col(name).alias(f"{side}_{name}") for name in ("node", "n_shingles", "own", "component", "bitmap")],
        )
        for side in ("a", "b")
    )
    pairs = (
        one.join(other.drop("combined"), "cluster")
        .where(
            (F.col("a_node") < F.col("b_node"))
            & (F.col("a_component") != F.col("b_component"))
            & _may_link("a_", "b_", percent)
            & _bitmaps_agree(percent)
        )
        .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
        .distinct()
    )
    return _links(docs, sets, pairs, percent)


def _components(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    clusters = _shared_signatures(sets)
    links = _centre_links(docs, sets, clusters, percent)
    rest = _open_clusters(clusters, links)
    links = links.unionByName(_member_links(docs, sets, rest.where("NOT crowded"), percent))
    crowded = rest.where("crowded").select("node").distinct()
    if not crowded.isEmpty():
        texts = _texts_of(docs, sets, crowded).drop("node")
        again = saved(_indexed_sets(texts, _frequent_tokens(texts, percent, whole=True), percent), "shingle-sets")
        clusters = _shared_signatures(again)
        links = links.unionByName(_centre_links(docs, again, clusters, percent))
        links = links.unionByName(_member_links(docs, again, _open_clusters(clusters, links), percent))
    return connected(links)


def near_copy_groups(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group near copies: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Documents without words link with nothing.  Rows that repeat an
    id are compared each on its own; a document without an id takes part, and
    its group is named by the smallest id present, if any.
    """
    source = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{text_col}`"].alias("text"))
    source = source.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    sets = saved(_indexed_sets(source, _frequent_tokens(source, percent), percent), "shingle-sets")
    labels = _components(source, sets.where("n_shingles > 0"), percent)
    grouped = (
        sets.where("n_shingles > 0")
        .select("doc_id", "n_shingles", "node")
        .join(labels, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    empty = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(names, "component").select("doc_id", "n_shingles", "component_id").unionByName(empty)


def drop_near_copies(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each group, the one with the smallest id.

    Documents keep all their columns.  Documents without words all stay, and
    so do rows without an id.  Rows that repeat the smallest id stay together.
    """
    groups = near_copy_groups(docs, percent, id_col, text_col)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return unpack(pack(docs, id_col, text_col).join(copies, "doc_id", "left_anti"), docs, id_col, text_col)


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
