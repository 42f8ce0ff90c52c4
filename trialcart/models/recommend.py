"""Products that a household has never bought and is likeliest to try next.

A factor model learns from how often each household bought each product
(implicit feedback, alternating least squares) and is saved with its
purchases.  Every household is then scored against every product in blocks:
each task holds some households and some products, leaves out what was bought
and keeps the best few, so no task's size grows with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialcart.sources.tables import write_table

PRODUCT_BLOCK = 20_000
HOUSEHOLD_BLOCK = 4_000
SETTINGS = {"rank": 16, "maxIter": 8, "regParam": 0.1, "alpha": 5.0}


def numbered_keys(keys: DataFrame, path: str) -> DataFrame:
    """A one-column table's distinct keys and `number`, from 0 in ascending order (the model takes 32-bit ids only)."""
    key = keys.columns[0]
    dealt = keys.distinct().repartitionByRange(key).sortWithinPartitions(key)
    dealt = write_table(dealt.withColumn("place", F.monotonically_increasing_id()), path)
    part = F.shiftright("place", 33).alias("part")
    sizes = dealt.groupBy(part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task that wrote
    shifts = sizes.select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return dealt.withColumn("part", part).join(F.broadcast(shifts), "part").select(
        key, (F.col("place") + F.col("shift")).cast("int").alias("number"))


def fit_recommender(lines: DataFrame, folder: str, last_week: int, seed: int, settings: dict | None = None) -> None:
    """Learn from lines up to `last_week`, and save the model and its purchases in `folder`."""
    bought = write_table(lines.filter(F.col("WEEK_NO") <= last_week).groupBy("household_key", "PRODUCT_ID")
                         .agg(F.count(F.lit(1)).cast("float").alias("times")), f"{folder}/pairs")
    households = numbered_keys(bought.select("household_key"), f"{folder}/household_keys")
    products = numbered_keys(bought.select("PRODUCT_ID"), f"{folder}/product_keys")
    purchases = bought.join(households.withColumnRenamed("number", "household"), "household_key").join(
        products.withColumnRenamed("number", "product"), "PRODUCT_ID")
    # In a fixed order, so that sums, and with them scores, are the same in every run.
    purchases = write_table(purchases.repartitionByRange("household", "product").sortWithinPartitions("household", "product"),
                            f"{folder}/purchases")
    if purchases.isEmpty():
        return
    als = ALS(userCol="household", itemCol="product", ratingCol="times", implicitPrefs=True, seed=seed, **(settings or SETTINGS))
    als.fit(purchases).write().overwrite().save(f"{folder}/model")


def best_untried(n: int):
    """The n best products of a block for each of some households, without those they bought."""

    def best(households: pa.Table, products: pa.Table) -> pa.Table:
        number = products["product"].to_numpy()
        factors, likings = (np.stack(t["features"].to_numpy()) if len(t) else np.zeros((0, 1)) for t in (products, households))
        order = np.argsort(number)
        number, factors = number[order], factors[order].astype(float)
        found = []
        for household, liking, bought in zip(households["household"].to_pylist(), likings.astype(float), households["bought"]):
            score = (factors @ liking).round(6)
            score[np.searchsorted(number, np.array(bought.as_py() or [], int))] = -np.inf
            least = np.partition(score, -n)[-n] if len(score) > n else -np.inf
            at = np.flatnonzero((score >= least) & np.isfinite(score))
            at = at[np.argsort(-score[at], kind="stable")][:n]
            found.append((np.full(len(at), household), number[at], score[at]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.float64()))],
                        names=["household", "product", "score"])

    return best


def recommend(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """household_key, rank (from 1), PRODUCT_ID and score: each household's `n` likeliest untried products.

    Reads what `fit_recommender` saved.  Ties go to the smaller PRODUCT_ID; a
    household with fewer untried products gets all of them.
    """
    purchases = spark.read.parquet(f"{folder}/purchases")
    if purchases.isEmpty():
        return spark.createDataFrame([], "household_key long, rank int, PRODUCT_ID long, score double")
    model = ALSModel.load(f"{folder}/model")
    last = purchases.agg(F.max("household"), F.max("product")).first()
    block, crowd = (F.floor(F.col(c) / size).cast("int") for c, size in (("product", PRODUCT_BLOCK), ("household", HOUSEHOLD_BLOCK)))
    every_block, every_crowd = (F.explode(F.sequence(F.lit(0), F.lit(top // size)))
                                for top, size in ((last[1], PRODUCT_BLOCK), (last[0], HOUSEHOLD_BLOCK)))
    bought = purchases.groupBy("household", block.alias("block")).agg(F.collect_list("product").alias("bought"))
    likings = model.userFactors.select(F.col("id").alias("household"), "features", every_block.alias("block")).join(
        bought, ["household", "block"], "left").withColumn("crowd", crowd)
    offers = model.itemFactors.select(F.col("id").alias("product"), "features", every_crowd.alias("crowd")).withColumn("block", block)
    found = likings.groupBy("block", "crowd").cogroup(offers.groupBy("block", "crowd")).applyInArrow(
        best_untried(n), "household int, product int, score double")
    likeliest = Window.partitionBy("household").orderBy(F.desc("score"), "product")
    ranked = found.withColumn("rank", F.row_number().over(likeliest)).filter(F.col("rank") <= n)
    households, products = (purchases.select(c, k).distinct() for c, k in (("household", "household_key"), ("product", "PRODUCT_ID")))
    return ranked.join(households, "household").join(products, "product").select("household_key", "rank", "PRODUCT_ID", "score")
