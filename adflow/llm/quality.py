"""Quality rules: count what is odd in a text, and compare its wording with trusted texts.

The wording is judged by a log-likelihood ratio.  Words and pairs of
neighbouring words are hashed into buckets, and the buckets are counted twice:
over the trusted documents and over the whole corpus.  Each document scores
the mean of log(trusted share / corpus share) over its n-grams, so long and
short texts compare.  Texts made of symbols, shouting or word lists score far
below running prose.

Everything is DataFrame functions.  Counting explodes words inside the scan
stage and sums there, so only bucket counts and one row per document move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import read_table, saved

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
# Bits for a window's place in its text; no array is longer.
PLACE_BITS = 31

BUCKETS = 1 << 16
# Added to each bucket's count, so that rare n-grams stay near a ratio of one.
PRIOR = 5.0
# Documents whose mean log ratio is below this are rejected.
MIN_LOG_RATIO = -0.07
# Trusted wording is learned from at most this many documents, so their ids fit a broadcast.
MAX_TRUSTED = 100_000


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The words of a text, divided by ASCII white space; none for a null.

    Splitting at a plain space needs no regular expression, so other white
    space is replaced by spaces first.
    """
    spaced = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of three words that occur at least twice.

    Sorting brings equal windows side by side, however long the text is.  Most
    windows occur once, so a first sort on plain numbers, the upper bits of a
    window's hash above its place, leaves only candidates; these are sorted
    again by their whole hash.
    """
    rest = F.greatest(F.size(words) - (REPEAT_WORDS - 1), F.lit(0))
    shifted = [F.slice(words, step + 1, rest).alias(f"w{step}") for step in range(REPEAT_WORDS)]
    windows = F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window))
    places = (1 << PLACE_BITS) - 1

    def neighbours(ordered: Column, key) -> Column:
        """The elements whose key equals that of the one before or after."""
        return F.filter(
            ordered,
            lambda value, at: (key(value) == key(F.get(ordered, at - 1))) | (key(value) == key(F.get(ordered, at + 1))),
        )

    def count(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda hash_, at: hash_.bitwiseAND(F.lit(~places)).bitwiseOR(at.cast("bigint")))
        likely = let(F.sort_array(packed), lambda o: neighbours(o, lambda value: F.shiftright(value, PLACE_BITS)))
        whole = F.transform(
            F.transform(likely, lambda value: value.bitwiseAND(F.lit(places)).cast("int")),
            lambda at: F.struct(F.get(hashes, at).alias("hash"), at.alias("at")),
        )
        twice = let(F.sort_array(whole), lambda o: neighbours(o, lambda window: window["hash"]))
        inside = F.flatten(F.transform(twice, lambda w: F.array(*[w["at"] + step for step in range(REPEAT_WORDS)])))
        return F.size(F.array_distinct(inside))

    return let(windows, count).cast("bigint")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint")


def _measured(docs: DataFrame) -> DataFrame:
    """Packed documents with their words and the counts that the rules use."""
    split = docs.withColumn("words", words_of(F.col("text")))
    text = F.coalesce("text", F.lit(""))
    counts = split.select(
        "*",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    many_repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return counts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | many_repeats)


def _grams(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word: the buckets of the word and of the pair it begins."""
    following = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = docs.select(*keep, F.explode_outer(F.arrays_zip(F.col("words").alias("a"), following.alias("b"))).alias("pair"))
    word, after = F.col("pair.a"), F.col("pair.b")
    return pairs.select(
        *keep,
        F.when(word.isNotNull(), F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")).alias("one"),
        F.when(after.isNotNull(), F.pmod(F.xxhash64(word, after), F.lit(BUCKETS)).cast("int")).alias("two"),
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """``bucket`` and ``ratio``: log share among trusted texts over log share in the corpus.

    ``trusted`` holds the ids of trusted documents.  Of more than
    ``max_trusted``, those whose ids hash lowest are used.  Without any, all
    ratios are zero.
    """
    chosen = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id")).limit(max_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    rows = _grams(marked.select("trusted", words_of(F.col("text")).alias("words")), "trusted")
    counts = (
        rows.select("trusted", F.explode(F.array("one", "two")).alias("bucket"))
        .where("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted"))
    )
    counts = saved(counts, "ngram-counts")
    all_corpus, all_trusted = counts.agg(
        F.coalesce(F.sum("corpus"), F.lit(0)), F.coalesce(F.sum("trusted"), F.lit(0))
    ).first()
    share = F.col("corpus") / F.lit(all_corpus)
    # The prior follows the corpus, so a bucket without trusted counts tends to a ratio of one.
    expected = (F.col("trusted") + PRIOR * BUCKETS * share) / (all_trusted + PRIOR * BUCKETS)
    return counts.select("bucket", F.log(expected / share).alias("ratio"))


def judge_quality(
    docs: DataFrame, trusted: DataFrame, least: float = MIN_LOG_RATIO, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measure every document and say whether to keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``log_ratio``.  Texts with few words or many repeats fail at once; the
    others are kept from a mean log ratio of ``least`` on.  Null texts have no
    words.  Every row is judged, repeated rows included.
    """
    source = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{text_col}`"].alias("text"))
    ratios = log_ratios(source, trusted)
    measured = _measured(source).withColumn("row", F.monotonically_increasing_id())
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    grams = _grams(measured, "row", "doc_id", *columns)
    one = F.broadcast(ratios.select(F.col("bucket").alias("one"), F.col("ratio").alias("one_ratio")))
    two = F.broadcast(ratios.select(F.col("bucket").alias("two"), F.col("ratio").alias("two_ratio")))
    scored = grams.join(one, "one", "left").join(two, "two", "left")
    total = F.sum(F.coalesce("one_ratio", F.lit(0.0)) + F.coalesce("two_ratio", F.lit(0.0)))
    # A text of n words has n words and n - 1 pairs.
    return (
        scored.groupBy("row", "doc_id", *columns)
        .agg(total.alias("total"))
        .withColumn("log_ratio", F.round(F.col("total") / F.greatest(2 * F.col("n_words") - 1, F.lit(1)), 9))
        .select("doc_id", *columns, (~F.col("base_failed") & (F.col("log_ratio") >= least)).alias("kept"), "log_ratio")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document against those labelled as good."""
    labels = read_table(spark, data_dir, "labels")
    return judge_quality(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))
