"""From raw documents to training tokens, one filter after another.

Each stage takes the documents that the one before it kept.  Stage results
are written as Parquet tables and read again, so a lost executor never sends
the work back further than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adflow.llm import bpe, decontaminate, lines, near_copies, toxicity
from adflow.llm.corpus import prepare, read_table, saved


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that a model trained on the labelled ones calls toxic."""
    model = toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that several documents repeat, except in one of them."""
    prepare(spark)
    return lines.drop_common_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    prepare(spark)
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents with too many words from benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the remaining documents into token ids."""
    prepare(spark)
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_common_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
