"""Collapse logged conversations to their longest snapshots and render them.

Chat logs often save a conversation again after every turn, so most entries
are beginnings of longer ones.  A rolling hash over position, role and text
names every beginning of every conversation.  A conversation whose last hash
is an inner hash of another one is such a beginning and is dropped; of equal
conversations the one with the smallest id stays.  Only what stays is
rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adflow.llm.corpus import read_table, saved

# Text around each turn, and after the last one.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``place`` and the hash of the conversation up to it.

    Turns go by number, then by role and text where numbers repeat.  Every
    turn is hashed together with its place, so the running exclusive-or over
    turns depends on their order.  Two independent hashes make 128 bits.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    rolling = Window.partitionBy("conv_id").orderBy("place")
    # A null hashes like nothing at all, so missing values are marked.
    parts = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return placed.withColumns(
        {
            "prefix": F.struct(
                F.bit_xor(F.xxhash64(*parts)).over(rolling).alias("a"),
                F.bit_xor(F.xxhash64(F.lit("second"), *parts)).over(rolling).alias("b"),
            )
        }
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one continues: ``conv_id``, ``n_turns``, ``n_copies``.

    ``n_copies`` counts the conversations equal to it, itself included.
    """
    hashed = saved(prefix_hashes(turns).select("conv_id", "place", "prefix"), "conversation-prefixes")
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct("place", "prefix")).alias("end"))
    whole = ends.groupBy(F.col("end.prefix").alias("prefix"), F.col("end.place").alias("n_turns")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    inner = hashed.join(ends.select("conv_id", F.col("end.place").alias("n_turns")), "conv_id").where(
        F.col("place") < F.col("n_turns")
    )
    return whole.join(inner.select("prefix").distinct(), "prefix", "left_anti").select("conv_id", "n_turns", "n_copies")


def render_conversations(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render every maximal conversation: ``conv_id``, ``n_turns``, ``n_copies``, ``text``.

    Turns without a conversation id are left out, since nothing tells which of
    them belong together.  A missing role is rendered as ``user``, a missing
    text as an empty one.
    """
    names = {"conv_id": id_col, "turn": turn_col, "role": role_col, "text": text_col}
    turns = conversations.select(*[conversations[f"`{old}`"].alias(new) for new, old in names.items()])
    turns = turns.where(F.col("conv_id").isNotNull())
    kept = saved(maximal_conversations(turns), "maximal-conversations")
    rendered = F.concat(
        F.lit(TURN_START), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(TURN_END)
    )
    # Ordered as in prefix_hashes: by number, then role and text.
    turn = F.struct("turn", "role", "text", rendered.alias("rendered"))
    texts = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies")
    return texts.agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(turn)), lambda t: t["rendered"]), "").alias("text")
    ).withColumn("n_turns", F.col("n_turns").cast("bigint"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat training texts: every logged conversation once, in its longest form."""
    return render_conversations(read_table(spark, data_dir, "conversations"))
