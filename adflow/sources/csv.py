"""Typed CSV readers for the raw files, and the count-table reload.

Every reader applies an explicit schema bound by position (the header line
is skipped, never used for names or types), so no pass over the data is
spent on discovery.  Cells that do not parse become null instead of failing
the read.  An empty quoted text cell stays an empty string, while an empty
unquoted cell is null: the readers mark nulls with a sentinel that never
appears in the files, so that only truly empty fields are null.  A quote inside
a quoted cell is written twice, and a backslash is an ordinary character.

A quoted cell may hold line breaks only if a reader is called with
``multi_line``.  Spark then reads each file in one task, so this is off by
default; large files with such cells should come in many parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Null marker for readers that must keep "" distinct from an absent value.
NULL_SENTINEL = "\u0000"

BEHAVIOR_LOG_SCHEMA = "user_id bigint, time_stamp bigint, btag string, cate_id bigint, brand_id bigint"
RAW_SAMPLE_SCHEMA = "user_id bigint, time_stamp bigint, adgroup_id bigint, pid string, nonclk int, clk int"
AD_FEATURE_SCHEMA = "adgroup_id bigint, cate_id bigint, campaign_id bigint, customer_id bigint, brand_id bigint, price double"
USER_PROFILE_SCHEMA = (
    "user_id bigint, cms_segid int, cms_group_id int, final_gender_code int, age_level int, "
    "pvalue_level int, shopping_level int, occupation int, new_user_class_level int"
)


def read_typed_csv(
    spark: SparkSession, path: str, schema: str, null_value: str = NULL_SENTINEL, multi_line: bool = False
) -> DataFrame:
    """Headered CSV bound by position to ``schema``; unparsable cells become null."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", null_value)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def scan_behavior_log(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The behaviour log file: empty cells are null, an empty quoted tag stays ''."""
    return read_typed_csv(spark, path, BEHAVIOR_LOG_SCHEMA, multi_line=multi_line)


def scan_raw_sample(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The impression file, slot text unchanged in case and white space."""
    return read_typed_csv(spark, path, RAW_SAMPLE_SCHEMA, multi_line=multi_line)


def scan_ad_feature(spark: SparkSession, path: str, fill_missing_ids: bool = False) -> DataFrame:
    """The ad file, where missing values are spelled NULL.

    Nulls are kept by default.  With ``fill_missing_ids`` a missing category,
    campaign, advertiser or brand becomes -1; callers must then not treat -1
    as a real brand, for instance when building brand pools.
    """
    ads = read_typed_csv(spark, path, AD_FEATURE_SCHEMA, null_value="NULL")
    return replace_missing_ids(ads, ID_COLUMNS) if fill_missing_ids else ads


# Id columns of the ad file that may be missing.
ID_COLUMNS = ("cate_id", "campaign_id", "customer_id", "brand_id")


def replace_missing_ids(df: DataFrame, columns, value: int = -1) -> DataFrame:
    """Replace null ids in ``columns`` with ``value`` (an explicit opt-in; nulls are the default)."""
    return df.fillna(value, subset=list(columns))


def scan_user_profile(spark: SparkSession, path: str) -> DataFrame:
    """The user profile file; empty spending and city levels stay null."""
    return read_typed_csv(spark, path, USER_PROFILE_SCHEMA)


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headered CSV with header names as column names and every value as text."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", NULL_SENTINEL)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def action_count_schema(item_column: str) -> str:
    return f"user_id bigint, {item_column} bigint, pv bigint, fav bigint, cart bigint, buy bigint"


def read_action_counts(spark: SparkSession, path: str, item_column: str = "cate_id") -> DataFrame:
    """Saved count table; empty cells (absent actions or ids) read as null."""
    return read_typed_csv(spark, path, action_count_schema(item_column))
