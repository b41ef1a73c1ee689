"""Campaign results: impressions, clicks and the purchases that followed clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adflow.sources import tables


def credited_purchases(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """(adgroup_id) for each purchase that follows a click of the same user and category.

    Both sides have ``user_id``, ``cate_id`` and ``time_stamp``; clicks also
    have ``adgroup_id``.  A purchase goes to the latest click at or before it,
    among clicks of one second to the smallest ad.  Clicks and purchases of a
    user and category are put in order together, so no purchase is paired with
    more than the click before it.
    """
    keys = ["user_id", "cate_id", "time_stamp"]
    known = F.col("user_id").isNotNull() & F.col("cate_id").isNotNull() & F.col("time_stamp").isNotNull()
    firsts = clicks.where(known).groupBy(*keys).agg(F.min("adgroup_id").alias("clicked"))
    bought = purchases.where(known).select(*keys, F.lit(None).cast("bigint").alias("clicked"))
    both = firsts.withColumn("purchase", F.lit(False)).unionByName(bought.withColumn("purchase", F.lit(True)))
    order = Window.partitionBy("user_id", "cate_id").orderBy("time_stamp", "purchase")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = both.withColumn("adgroup_id", F.last("clicked", ignorenulls=True).over(before))
    return latest.where("purchase AND adgroup_id IS NOT NULL").select("adgroup_id")


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(campaign_id, impressions, clicks, purchases) of every campaign.

    Impressions of ads that the ad table lacks are counted under a null
    campaign.
    """
    ads = tables.ad_feature(spark, data_dir).select("adgroup_id", "campaign_id", "cate_id")
    impressions = tables.raw_sample(spark, data_dir)
    clicked = F.coalesce((F.col("clk") == 1).cast("bigint"), F.lit(0))
    shown = impressions.groupBy("adgroup_id").agg(F.count("*").alias("impressions"), F.sum(clicked).alias("clicks"))
    clicks = impressions.where("clk = 1").select("user_id", "time_stamp", "adgroup_id").join(ads.drop("campaign_id"), "adgroup_id")
    purchases = tables.behavior_log(spark, data_dir).where("btag = 'buy'").select("user_id", "cate_id", "time_stamp")
    credited = credited_purchases(clicks, purchases).groupBy("adgroup_id").agg(F.count("*").alias("purchases"))
    results = ads.select("adgroup_id", "campaign_id").join(shown, "adgroup_id", "full_outer").join(credited, "adgroup_id", "left")
    totals = [F.sum(F.coalesce(name, F.lit(0))).cast("bigint").alias(name) for name in ("impressions", "clicks", "purchases")]
    return results.groupBy("campaign_id").agg(*totals)
