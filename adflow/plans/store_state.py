"""The serving key-value store, resolved from its write log.

``cache_entries`` records every write made to the store: hash writes for
``ad_features``, ``user_features``, ``recall_cate`` and ``recall_brand``, and
set additions for ``recall_ads``.  These jobs turn the log into the current
value of every key, the current candidate set of every user and typed feature
records.  Keys compare as exact text, as the store compares them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adflow.config import HASH_STORES, STORE_AD_FEATURES, STORE_RECALL_ADS, STORE_USER_FEATURES, USER_FEATURE_FIELDS
from adflow.functions.text import canonical_key_id, to_bigint
from adflow.operators.latest import latest_per_key
from adflow.sources import tables

AD_FEATURE_SCHEMA = T.StructType([T.StructField("price", T.DoubleType())])
USER_FEATURE_SCHEMA = T.StructType([T.StructField(name, T.IntegerType()) for name in USER_FEATURE_FIELDS])
# Typed columns of a parsed feature record: the ad price, then the user attributes.
PARSED_COLUMNS = ("price", *USER_FEATURE_FIELDS)
# Standard JSON only, however long its texts and numbers and however deep its members.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else; false for a null.

    The parser stops at the end of the first value it finds, so the text is
    read as a member of an object that ends with the text's own hash.  Only if
    the text ends where its object does is the hash found there.
    """
    mark = F.xxhash64(text)
    framed = F.concat(F.lit('{"value":'), text, F.lit(',"end":'), mark.cast("string"), F.lit("}"))
    parsed = F.from_json(framed, "value struct<_: string>, end bigint", STRICT_JSON)
    return F.coalesce(parsed["value"].isNotNull() & (parsed["end"] == mark), F.lit(False))


def current_values(entries: DataFrame, stores=HASH_STORES) -> DataFrame:
    """Current payload, time and write count of every key of the hash stores."""
    hash_writes = entries.where(F.col("store_name").isin(*stores))
    return latest_per_key(hash_writes, ["store_name", "entry_key"], "written_at", "payload", count_col="writes").select(
        "store_name", "entry_key", "payload", "written_at", F.col("writes").cast("bigint")
    )


def cache_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the write log to the current value of every key in the four hash stores."""
    return current_values(tables.cache_entries(spark, data_dir))


def candidate_sets(entries: DataFrame) -> DataFrame:
    """Each user's current candidate set: (user_id, adgroup_id, first_added).

    Only keys that are canonical decimal integers can be looked up by a user
    id; payloads are ad ids with surrounding white space removed.
    """
    adds = entries.where(F.col("store_name") == F.lit(STORE_RECALL_ADS)).select(
        canonical_key_id(F.col("entry_key")).alias("user_id"),
        to_bigint(F.col("payload")).alias("adgroup_id"),
        "written_at",
    )
    valid = adds.where(F.col("user_id").isNotNull() & F.col("adgroup_id").isNotNull())
    return valid.groupBy("user_id", "adgroup_id").agg(F.min("written_at").alias("first_added"))


def candidate_sets_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the candidate-set write log into each user's current set of ads."""
    return candidate_sets(tables.cache_entries(spark, data_dir))


def parse_features(current: DataFrame) -> DataFrame:
    """Typed feature records from current ad_features and user_features values.

    ``valid`` is true when the payload is a JSON object; otherwise every field
    is null.  Members of other names are ignored; fields of the other store are
    null.
    """
    rows = current.where(F.col("store_name").isin(STORE_AD_FEATURES, STORE_USER_FEATURES))
    is_object = is_json_object(F.col("payload"))
    ad = F.from_json(F.col("payload"), AD_FEATURE_SCHEMA, STRICT_JSON)
    user = F.from_json(F.col("payload"), USER_FEATURE_SCHEMA, STRICT_JSON)
    is_ad = F.col("store_name") == F.lit(STORE_AD_FEATURES)
    is_user = F.col("store_name") == F.lit(STORE_USER_FEATURES)
    fields = [F.when(is_object & is_ad, ad["price"]).alias("price")]
    for name in PARSED_COLUMNS[1:]:
        fields.append(F.when(is_object & is_user, user[name]).alias(name))
    return rows.select(
        "store_name",
        "entry_key",
        to_bigint(F.col("entry_key")).alias("id"),
        is_object.alias("valid"),
        *fields,
    )


def parse_cached_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ad and user feature values parsed into typed columns, with a validity flag."""
    return parse_features(current_values(tables.cache_entries(spark, data_dir), (STORE_AD_FEATURES, STORE_USER_FEATURES)))
