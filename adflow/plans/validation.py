"""Check the source tables against their documented values and references.

Run before models are trained.  Every row that breaks a rule is saved with the
names of all rules it breaks, so that the faults can be traced; the tables
themselves stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import ACTIONS, SLOTS
from adflow.session import fresh_path
from adflow.sources import tables


def _one_outcome() -> Column:
    return ((F.col("clk") == 1) & (F.col("nonclk") == 0)) | ((F.col("clk") == 0) & (F.col("nonclk") == 1))


def _level(name: str, highest: int) -> Column:
    return F.col(name).isNull() | F.col(name).between(1, highest)


def _listed(name: str) -> Column:
    """Whether the lookup added by ``_with_lookup`` found the row's key."""
    return F.col(f"_in_{name}").isNotNull()


def _with_lookup(rows: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    known = keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn(f"_in_{name}", F.lit(True))
    return rows.join(known, key, "left")


def rules() -> dict[str, dict[str, Column]]:
    """By table and name, what must hold for each row; a null counts as broken."""
    return {
        tables.BEHAVIOR_LOG: {"known_action": F.col("btag").isin(*ACTIONS)},
        tables.RAW_SAMPLE: {
            "known_slot": F.col("pid").isin(*SLOTS),
            "one_outcome": _one_outcome(),
            "ad_described": _listed("ads"),
            "user_described": _listed("profiles"),
            "user_active": _listed("log"),
        },
        tables.USER_PROFILE: {
            "known_gender": F.col("final_gender_code").isin(1, 2),
            "known_levels": _level("pvalue_level", 3) & _level("new_user_class_level", 4),
        },
    }


def validate_source_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """(rule, table_name, rows_checked, violations), one row per rule.

    The rows that break rules are saved as ``<output_dir>/<table>``, with the
    column ``broken_rules``.
    """
    output_dir = output_dir or fresh_path(spark, "broken-rows")
    impressions = tables.raw_sample(spark, data_dir)
    for keys, key, name in (
        (tables.ad_feature(spark, data_dir), "adgroup_id", "ads"),
        (tables.user_profile(spark, data_dir), "user_id", "profiles"),
        (tables.behavior_log(spark, data_dir), "user_id", "log"),
    ):
        impressions = _with_lookup(impressions, keys, key, name)
    checked = {
        tables.BEHAVIOR_LOG: tables.behavior_log(spark, data_dir),
        tables.RAW_SAMPLE: impressions,
        tables.USER_PROFILE: tables.user_profile(spark, data_dir),
    }
    report = []
    for table, conditions in rules().items():
        broken = F.array_compact(
            F.array(*[F.when(~F.coalesce(holds, F.lit(False)), F.lit(rule)) for rule, holds in conditions.items()])
        )
        columns = tables.read_table(spark, data_dir, table).columns
        faulty = checked[table].withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)
        path = f"{output_dir.rstrip('/')}/{table}"
        faulty.select(*columns, "broken_rules").write.parquet(path)
        counts = spark.read.parquet(path).select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().collect()
        violations = {row["rule"]: row["count"] for row in counts}
        rows = tables.read_table(spark, data_dir, table).count()
        report += [(rule, table, rows, violations.get(rule, 0)) for rule in conditions]
    return spark.createDataFrame(report, "rule string, table_name string, rows_checked bigint, violations bigint")
