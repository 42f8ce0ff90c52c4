"""Coupon campaigns: who was eligible for which product, and which campaign was running.

Expanding product x coupon x household and then masking the campaigns that
were not running would build a cross product.  Here each category row meets
the campaigns of its own product and household as two arrays, at most as long
as the campaign calendar, so rows are neither multiplied nor joined to
themselves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.operators.lines import category_products

ROWS_A_TASK = 1_000_000


def coupon_campaigns(coupon: DataFrame, product: DataFrame, categories: str | Iterable[str]) -> DataFrame:
    """Distinct (PRODUCT_ID, CAMPAIGN) with a positive coupon for a category product."""
    cat = category_products(product, categories).select("PRODUCT_ID")
    return (coupon.filter(F.col("COUPON_UPC") > 0).join(cat, "PRODUCT_ID", "left_semi")
            .select("PRODUCT_ID", "CAMPAIGN").distinct())


def campaign_calendar(campaign_desc: DataFrame) -> DataFrame:
    """The campaign calendar; a fixed, small table (one row per campaign), broadcast to every join."""
    return F.broadcast(campaign_desc.select("CAMPAIGN", "DESCRIPTION", "START_DAY", "END_DAY"))


def targets(campaign_table: DataFrame) -> DataFrame:
    """Distinct (household_key, CAMPAIGN) targeting pairs; the table's own DESCRIPTION is ignored."""
    return campaign_table.select("household_key", "CAMPAIGN").distinct()


def campaign_eligibility(product: DataFrame, coupon: DataFrame, campaign_desc: DataFrame,
                         campaign_table: DataFrame, categories: str | Iterable[str]) -> DataFrame:
    """One row per distinct (household_key, PRODUCT_ID, CAMPAIGN) a targeted household holds a coupon for.

    A campaign has as many rows as its households times its products, made from
    two short tables.  So the rows are counted first, and the households of a
    campaign are dealt to as many slices as its rows need tasks.
    """
    pc, households = coupon_campaigns(coupon, product, categories), targets(campaign_table)
    sizes = (pc.groupBy("CAMPAIGN").agg(F.count("*").alias("products"))
             .join(households.groupBy("CAMPAIGN").agg(F.count("*").alias("households")), "CAMPAIGN")
             .select((F.col("products") * F.col("households")).alias("rows"))
             .agg(F.sum("rows").alias("all"), F.max("rows").alias("most")).first())
    slices = (sizes["most"] or 0) // ROWS_A_TASK + 1
    dealt = (households.withColumn("_slice", F.pmod(F.xxhash64("household_key"), F.lit(slices)))
             .repartition((sizes["all"] or 0) // ROWS_A_TASK + 1, "CAMPAIGN", "_slice"))
    offered = pc.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    held = dealt.join(offered, ["CAMPAIGN", "_slice"])
    return (held.join(campaign_calendar(campaign_desc), "CAMPAIGN", "left")
            .select("household_key", "PRODUCT_ID", "CAMPAIGN", "DESCRIPTION", "START_DAY", "END_DAY"))


def with_active_campaign(rows: DataFrame, product: DataFrame, coupon: DataFrame, campaign_desc: DataFrame,
                         campaign_table: DataFrame, categories: str | Iterable[str]) -> DataFrame:
    """Attach CAMPAIGN, DESCRIPTION and active_count: the lowest active campaign, its type, and how many are active.

    Each row meets two short arrays, its product's coupon campaigns and its
    household's, and filters them in place.  Rows without an active campaign
    have a NULL campaign and count 0.
    """
    calendar = coupon_campaigns(coupon, product, categories).join(campaign_calendar(campaign_desc), "CAMPAIGN")
    offered = calendar.groupBy("PRODUCT_ID").agg(
        F.sort_array(F.collect_list(F.struct("CAMPAIGN", "DESCRIPTION", "START_DAY", "END_DAY"))).alias("_offered"))
    targeted = campaign_table.groupBy("household_key").agg(F.collect_set("CAMPAIGN").alias("_targeted"))
    active = F.filter("_offered", lambda c: F.col("DAY").between(c["START_DAY"], c["END_DAY"])
                      & F.array_contains("_targeted", c["CAMPAIGN"]))
    met = rows.join(offered, "PRODUCT_ID", "left").join(targeted, "household_key", "left").withColumn("_active", active)
    low = F.get("_active", F.lit(0))
    return met.select(*rows.columns, low["CAMPAIGN"].alias("CAMPAIGN"), low["DESCRIPTION"].alias("DESCRIPTION"),
                      F.coalesce(F.size("_active"), F.lit(0)).cast("bigint").alias("active_count"))
