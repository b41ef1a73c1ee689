"""Compare the stored ad and user features with the tables they came from.

Publishing never overwrites a key, so stored features grow old.  The audit
lists every key on either side with what is wrong with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import STORE_AD_FEATURES, STORE_USER_FEATURES, USER_FEATURE_FIELDS
from adflow.plans import store_state
from adflow.sources import tables

FIELDS = ("price", *USER_FEATURE_FIELDS)


def expected_features(ads: DataFrame, users: DataFrame) -> DataFrame:
    """What the stores should hold: (store_name, entry_key) with the price or the eight attributes."""
    stored_ads = ads.where(F.col("adgroup_id").isNotNull()).select(
        F.lit(STORE_AD_FEATURES).alias("store_name"), F.col("adgroup_id").cast("string").alias("entry_key"), "price"
    )
    stored_users = users.where(F.col("user_id").isNotNull()).select(
        F.lit(STORE_USER_FEATURES).alias("store_name"), F.col("user_id").cast("string").alias("entry_key"), *USER_FEATURE_FIELDS
    )
    return stored_ads.unionByName(stored_users, allowMissingColumns=True)


def audit_features(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """(store_name, entry_key, status, stale_fields) of every key on either side.

    ``stored`` holds parsed feature records.  Status is the first that applies
    of 'missing' (not stored), 'orphan' (not in the tables), 'invalid' (not
    readable), 'stale' (some field differs) and 'fresh'.  ``stale_fields``
    names the fields that differ, in ascending order.
    """
    keys = ["store_name", "entry_key"]
    have = stored.select(*keys, F.struct("valid", F.col("price").cast("float").alias("price"), *USER_FEATURE_FIELDS).alias("have"))
    want = expected.select(*keys, F.struct(F.col("price").cast("float").alias("price"), *USER_FEATURE_FIELDS).alias("want"))
    both = have.join(want, keys, "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"have.{name}").eqNullSafe(F.col(f"want.{name}")), F.lit(name)) for name in sorted(FIELDS)])
    )
    status = (
        F.when(F.col("have").isNull(), F.lit("missing"))
        .when(F.col("want").isNull(), F.lit("orphan"))
        .when(~F.col("have.valid"), F.lit("invalid"))
        .when(F.size(differing) > 0, F.lit("stale"))
        .otherwise(F.lit("fresh"))
    )
    return both.select(*keys, status.alias("status"), differing.alias("differing")).select(
        *keys,
        "status",
        F.when(F.col("status") == F.lit("stale"), F.col("differing")).otherwise(F.array().cast("array<string>")).alias("stale_fields"),
    )


def audit_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ad and user features that are missing, orphaned, unreadable or out of date."""
    expected = expected_features(tables.ad_feature(spark, data_dir), tables.user_profile(spark, data_dir))
    return audit_features(store_state.parse_cached_features(spark, data_dir), expected)
