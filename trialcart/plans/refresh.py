"""Keep the stored category facts up to date as deliveries of basket lines arrive.

A line can change only rows of its own household and product: it may be their
new first purchase, or replace an earlier line of the same basket.  So a
delivery recomputes the facts of the pairs it names, from all their lines, and
every other stored row is copied as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.operators.labels import PAIR
from trialcart.operators.lines import DEFAULT_CATEGORIES, category_products
from trialcart.plans.category import category_facts
from trialcart.sources.tables import RetailTables, write_new_table


def changed_rows(before: DataFrame, after: DataFrame, key: str = "ROW_ID") -> DataFrame:
    """`key`, change ('added', 'removed' or 'changed') and both rows, for keys whose rows differ; `key` is unique."""
    old = before.select(F.col(key), F.struct(*before.columns).alias("before"))
    new = after.select(F.col(key), F.struct(*before.columns).alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return old.join(new, key, "full").filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        key, change.alias("change"), "before", "after")


def refresh_category_facts(stored: DataFrame, t: RetailTables, delivery: DataFrame, folder: str,
                           categories=DEFAULT_CATEGORIES) -> tuple[DataFrame, DataFrame]:
    """The updated facts, written to `folder`, and (ROW_ID, change, first_purchase) of each row that differs.

    `t` holds all lines so far, delivered ones included, so a delivery that
    comes again changes nothing.  `folder` must be new: the stored table stays
    readable, and an update that fails halfway leaves it whole.
    """
    wanted = category_products(t.product, categories).select("PRODUCT_ID")
    pairs = write_new_table(delivery.join(wanted, "PRODUCT_ID", "left_semi").select(*PAIR).distinct(), f"{folder}/pairs")
    lines = t.transactions.join(pairs, PAIR, "left_semi")
    fresh = write_new_table(category_facts(t.with_transactions(lines), categories), f"{folder}/recomputed")
    facts = write_new_table(stored.join(pairs, PAIR, "left_anti").select(*fresh.columns).union(fresh), f"{folder}/category_facts")
    changes = changed_rows(stored.join(pairs, PAIR, "left_semi").select(*fresh.columns), fresh)
    return facts, changes.select("ROW_ID", "change", F.col("after.first_purchase").alias("first_purchase"))
