"""Toxicity scores from subword embeddings.

Every word is a bag of character n-grams, and each n-gram has an embedding.
The embeddings of a passage are averaged and a linear softmax turns the
average into two class probabilities.  Embeddings and softmax are trained
together.  A misspelt insult shares most n-grams with its usual form, so it
scores alike even if training never saw it.

A few insults would drown in the average of a long text.  Texts are therefore
cut into short passages, and a document is as toxic as its worst passage.
Labels exist only for whole documents; training lets the passages that already
score highest stand for their document, more so from step to step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import pack, read_table, unpack
from adflow.llm.words import ALPHANUMERIC, BYTE_STEP, mix, ramp, range_hashes, text_slices, utf8_buffers

# Labelled documents used for training, at most, of each class.
MAX_PER_CLASS = 1000
# Documents whose id hash falls into this fold of five are held out.
FOLDS = 5
HELD_OUT_FOLD = 0

BUCKET_BITS = 18
DIMENSIONS = 4
GRAM_BYTES = (3, 4, 5)
PASSAGE_WORDS = 16
# A passage with fewer n-grams is averaged as if it had this many.
LEAST_GRAMS = 80
BATCH_TEXTS = 50
# Bytes of text scored at a time; n-grams take over a hundred times as much memory.
SCORED_BYTES = 1 << 18
EPOCHS = 10
MIN_STEPS = 100
LEARNING_RATE = 0.1
MAX_SHARPNESS = 8.0
SEED = 7


@dataclass
class Passages:
    """Character n-grams of texts, by word and passage."""

    data: np.ndarray  # folded bytes, a zero around and between texts and words
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    passage: np.ndarray  # first word of each passage
    row: np.ndarray  # text of each passage


def cut_passages(column: pa.Array, words_each: int = PASSAGE_WORDS) -> Passages:
    """Lower-case texts and cut them into passages of a few words."""
    offsets, data = utf8_buffers(column)
    shifts = np.arange(len(offsets) - 1) + 1
    folded = np.zeros(len(data) + len(offsets), np.uint8)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    lower[~ALPHANUMERIC.is_word] = 0
    folded[np.arange(len(data)) + np.repeat(shifts, np.diff(offsets))] = lower[data]
    inside = folded != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    first = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    counts = -(-np.diff(first) // words_each)
    row = np.repeat(np.arange(len(counts)), counts)
    begins = first[row] + ramp(counts) * words_each
    # Blank what a passage repeats, so that one word cannot fill its average.
    passage = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(starts))))
    spelled = range_hashes(folded.astype(np.uint64), starts, ends, BYTE_STEP)
    _, kept = np.unique(mix(spelled + passage.astype(np.uint64)), return_index=True)
    again = np.ones(len(starts), bool)
    again[kept] = False
    edges = np.zeros(len(folded) + 1, np.int8)
    edges[starts[again]] += 1
    edges[ends[again]] -= 1
    folded[np.cumsum(edges[:-1], dtype=np.int8) > 0] = 0
    fresh = np.flatnonzero(~again)
    return Passages(folded, starts[fresh], ends[fresh], np.searchsorted(fresh, begins), row)


def gram_buckets(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: where n-grams start, and their buckets.

    An n-gram may begin or end with the border of its word, but not cross it.
    """
    inside = data != 0
    value = data.astype(np.uint32) + np.uint32(1)
    code = np.zeros(len(data), np.uint32)
    whole = np.ones(len(data), bool)
    for size in range(1, max(GRAM_BYTES) + 1):
        count = len(data) - size + 1
        if count <= 0:
            return
        code = code[:count] * np.uint32(16777619) ^ value[size - 1 :]
        if size >= 3:
            whole = whole[:count] & inside[size - 2 : size - 2 + count]
        elif size == 2:
            continue
        if size in GRAM_BYTES:
            at = np.flatnonzero(whole)
            yield at, (code[at] * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)


class Segments:
    """Sums of rows that belong to the same index; every index occurs."""

    def __init__(self, index: np.ndarray):
        self.order = np.argsort(index, kind="stable").astype(np.int32)
        self.sizes = np.bincount(index)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self.order], self.begins, axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model, folded into one logit per n-gram bucket."""

    weights: np.ndarray
    bias: float

    def passage_logits(self, passages: Passages) -> np.ndarray:
        total = np.zeros(len(passages.data) + 1, np.float64)
        count = np.zeros(len(passages.data) + 1, np.int64)
        for at, buckets in gram_buckets(passages.data):
            total[at + 2] += self.weights[buckets]
            count[at + 2] += 1
        total, count = np.cumsum(total), np.cumsum(count)
        bounds = np.append(passages.starts[passages.passage], len(passages.data))
        return np.diff(total[bounds]) / np.maximum(np.diff(count[bounds]), LEAST_GRAMS) + self.bias

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a text without words has the least."""
        passages = cut_passages(column)
        logits = np.full(len(column), -np.inf)
        np.maximum.at(logits, passages.row, self.passage_logits(passages))
        logits = np.where(np.isneginf(logits), min(self.bias, 0.0) - 1.0, logits)
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -50, 50)))


class TrainingBatch:
    """Some labelled texts, prepared so that a training step only sums.

    Words repeat, so the n-grams of each distinct word are summed only once.
    """

    def __init__(self, texts: list[str], labels: np.ndarray):
        passages = cut_passages(pa.array(texts, pa.string()))
        places: dict[bytes, int] = {}
        bounds = zip(passages.starts.tolist(), passages.ends.tolist())
        word = np.array([places.setdefault(passages.data[a:b].tobytes(), len(places)) for a, b in bounds], np.int32)
        data = np.frombuffer(b"\0" + b"\0".join(places) + b"\0", np.uint8)
        grams = list(gram_buckets(data))
        at = np.concatenate([at for at, _ in grams])
        # An n-gram starts at its word's first border or later.
        owner = np.cumsum(data == 0, dtype=np.int32)[at] - 1
        self.used, bucket = np.unique(np.concatenate([b for _, b in grams]), return_inverse=True)
        self.bucket = bucket.astype(np.int32)
        self.owner, self.word = owner, word
        stops = np.append(passages.passage[1:], len(word))
        self.passage = np.repeat(np.arange(len(stops), dtype=np.int32), stops - passages.passage)
        self.grams_of_word, self.grams_of_bucket = Segments(owner), Segments(self.bucket)
        self.uses_of_word, self.words_of_passage = Segments(word), Segments(self.passage)
        grams_each = self.words_of_passage.sums(self.grams_of_word.sizes[word].astype(np.float32))
        self.size = np.maximum(grams_each, LEAST_GRAMS)[:, None]
        self.row, self.texts = passages.row, len(texts)
        self.target = np.eye(2, dtype=np.float32)[labels][self.row]
        self.balance = (0.5 / np.maximum(np.bincount(labels, minlength=2), 1))[labels][self.row]

    def gradients(self, embeddings, softmax, bias, sharpness: float):
        """Gradients of the loss for the batch's embeddings, the softmax and its bias.

        ``sharpness`` says how far the most toxic passages stand for a text.
        """
        words = self.grams_of_word.sums(embeddings[self.bucket])
        mean = self.words_of_passage.sums(words[self.word]) / self.size
        logits = mean @ softmax + bias
        toxic = logits[:, 1] - logits[:, 0]
        highest = np.full(self.texts, -np.inf)
        np.maximum.at(highest, self.row, toxic)
        share = np.exp(sharpness * (toxic - highest[self.row]))
        share /= np.bincount(self.row, weights=share, minlength=self.texts)[self.row]
        chances = np.exp(logits - logits.max(1, keepdims=True))
        chances /= chances.sum(1, keepdims=True)
        error = ((chances - self.target) * (share * self.balance)[:, None]).astype(np.float32)
        per_word = self.uses_of_word.sums(((error @ softmax.T) / self.size)[self.passage])
        return self.grams_of_bucket.sums(per_word[self.owner]), mean.T @ error, error.sum(0)


def train(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit embeddings and softmax together, with step sizes that adapt (Adagrad).

    With labels of one class only, every text gets that class.
    """
    size = 1 << BUCKET_BITS
    rows = [row for row, text in enumerate(texts) if any(char.isalnum() for char in text)]
    texts, labels = [texts[row] for row in rows], np.asarray(labels, np.int64)[rows]
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(size), 4.0 if len(labels) and labels[0] == 1 else -4.0)
    rng = np.random.default_rng(SEED)
    # Each batch gets its share of both classes.
    parts = -(-len(texts) // BATCH_TEXTS)
    order = np.argsort(labels, kind="stable")
    batches = [TrainingBatch([texts[row] for row in order[part::parts]], labels[order[part::parts]]) for part in range(parts)]
    embeddings = rng.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [np.full_like(value, 1e-12) for value in (embeddings, softmax, bias)]
    steps = max(epochs * parts, MIN_STEPS)
    for step in range(steps):
        batch = batches[step % parts]
        found = batch.gradients(embeddings[batch.used], softmax, bias, MAX_SHARPNESS * step / steps)
        for value, total, gradient, at in zip(
            (embeddings, softmax, bias), seen, found, (batch.used, slice(None), slice(None))
        ):
            total[at] += gradient**2
            value[at] -= LEARNING_RATE * gradient / np.sqrt(total[at])
    weights = (embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float64)
    weights[np.sqrt(seen[0][:, 0]) <= 2e-6] = 0.0  # n-grams that no text had say nothing
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def held_out(id_col: str = "doc_id"):
    """Whether a document's label is kept for evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Train on labelled documents outside the held-out fold.

    At most ``max_per_class`` documents of each class are used, chosen by a
    hash of their id.  Rows without an id, text or label teach nothing.
    Training is one task, so its memory is a worker's and not the driver's, and
    it is repeated if the executor is lost.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    order = F.xxhash64(F.lit(SEED), "doc_id")
    chosen = [
        known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(max_per_class) for label in (0, 1)
    ]
    sample = docs.select("doc_id", "text").where("text IS NOT NULL")
    rows = sample.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        model = train([text for _, text, _ in known], np.array([label for _, _, label in known]))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    # The documents are read by all tasks; only the chosen ones move to the one that trains.
    trained = rows.select("doc_id", "text", "toxic").repartition(1).mapInArrow(run, "weights binary, bias double").first()
    if trained is None:  # no rows, no task
        return train([], np.array([]))
    return ToxicityModel(np.frombuffer(trained["weights"], np.float64), trained["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to rows that have a ``text``.

    Texts without words, null among them, get a fixed low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), limit=SCORED_BYTES)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(part.column("text")) for part in parts)]))

    return docs.withColumn("toxicity", score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all their columns."""
    scored = score_toxicity(pack(docs, id_col, text_col), model)
    return unpack(scored.where(F.col("toxicity") < threshold), docs, id_col, text_col)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
