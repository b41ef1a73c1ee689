"""What the corpus jobs share: table readers and safe handling of extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.session import fresh_path, ship_package


# Bytes of table data handed to a Python worker at once.
BATCH_BYTES = "8m"


def prepare(spark: SparkSession) -> None:
    """Make the package importable inside tasks and bound the batches they get.

    Texts differ a thousandfold in length, so a batch is limited by its bytes
    and not only by its rows.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table for a corpus job."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    This cuts the lineage: what follows reads files that every executor can
    reach, so losing an executor costs no recomputation of earlier steps.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_sorted(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write a table to a new folder, with rows divided into buckets by ``key`` and sorted in them.

    Joins on the key then read the table in place instead of shuffling it.
    There are as many buckets as shuffle partitions, so rows grouped by the
    key already lie as the table needs them.
    """
    spark = df.sparkSession
    table = "`" + path.rsplit("/", 1)[1].replace("-", "_") + "`"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table, format="parquet")
    rows = spark.table(table)
    # Only the name goes: the files are outside the warehouse and stay.
    spark.sql(f"DROP TABLE {table}")
    return rows


def pack(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Reduce documents to ``doc_id``, ``text`` and one struct ``rest``.

    Whatever other columns a table has travel inside ``rest``, so their names
    cannot clash with the columns a job adds.
    """
    rest = [docs[f"`{name}`"] for name in docs.columns if name not in (id_col, text_col)]
    return docs.select(
        docs[f"`{id_col}`"].alias("doc_id"),
        docs[f"`{text_col}`"].alias("text"),
        F.struct(F.lit(True).alias("_"), *rest).alias("rest"),
    )


def unpack(packed: DataFrame, like: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Restore the columns of ``like``, in their order, from packed documents."""
    source = {id_col: F.col("doc_id"), text_col: F.col("text")}
    return packed.select(
        *[source.get(name, F.col("rest").getField(name)).alias(name) for name in like.columns]
    )
