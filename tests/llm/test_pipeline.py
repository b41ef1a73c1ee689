"""All stages of the corpus pipeline, one after another, on small and odd tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from adflow.llm import bpe
from adflow.llm.corpus import saved


def test_stages_on_odd_tables(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    docs, kept = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, odd), name)
        assert docs.columns == documents.columns
        assert 0.5 * kept < docs.count() <= kept
        kept = docs.count()
    name, stage = corpus_pipeline.STAGES[-1]
    tokens = stage(spark, docs, odd)
    assert tokens.count() == kept
    decoded = bpe.decode(tokens, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = sorted((r[0] or -1, bytes(r[1])) for r in decoded.select("doc_id", "text_bytes").collect())
    assert found == sorted((r[0] or -1, bytes(r[1])) for r in texts.collect())


def test_stages_on_empty_tables(spark, odd, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
