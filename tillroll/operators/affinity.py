"""Pairs of items that share baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import attach, fits_broadcast, hot_keys
from tillroll.sinks.storage import ensure_checkpoint_dir

#: Items of a basket that meet in one row; a larger basket is spread over tasks in blocks of this size.
BLOCK_ITEMS = 256


def frequent_pairs(baskets: DataFrame, basket: str, item: str, min_baskets: int = 3, block: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of different items that share at least ``min_baskets`` baskets.

    Returns item_a and item_b (item_a the smaller), baskets, confidence_ab (the
    share of item_a's baskets that hold item_b), confidence_ba and lift (how
    many times more often than by chance).  Repeated rows count once; rows with a
    NULL basket or item don't count.  An item in fewer baskets than
    ``min_baskets`` can't be part of such a pair, so it goes before pairs are
    formed.  No pair that qualifies is left out.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    held = baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct().checkpoint()
    total = held.agg(F.count_distinct("basket")).first()[0]
    support = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets).checkpoint()
    small = fits_broadcast(support)

    def with_support(frame: DataFrame, column: str, name: str) -> DataFrame:
        """Add the number of baskets that hold ``column``; NULL for rare items."""
        counts = support.select(F.col("item").alias(column), F.col("n").alias(name))
        return attach(frame, counts, column, [name], broadcast=small, hot=None if small else hot_keys(frame, column))

    items = (with_support(held, "item", "n").where("n IS NOT NULL").groupBy("basket")
             .agg(F.sort_array(F.collect_list("item")).alias("items")).where(F.size("items") > 1))
    blocks = F.transform(F.sequence(F.lit(1), F.size("items"), F.lit(block)), lambda at: F.slice("items", at, block))
    large = items.where(F.size("items") > block).select("basket", blocks.alias("blocks"))
    large = large.select("basket", "blocks", F.explode(F.sequence(F.lit(0), F.size("blocks") - 1)).alias("i"))
    large = large.select("basket", "i", F.col("blocks")[F.col("i")].alias("left"),
                         F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("j", "right"))
    spread = large.repartition("basket", "i", "j").select("left", "right")
    met = items.where(F.size("items") <= block).select(F.col("items").alias("left"), F.col("items").alias("right")).union(spread)
    pairs = (met.select(F.explode("left").alias("item_a"), "right").select("item_a", F.explode("right").alias("item_b"))
             .where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= min_baskets))
    if not small:
        pairs = pairs.checkpoint()
    counted = with_support(with_support(pairs, "item_a", "n_a"), "item_b", "n_b")
    return counted.select(
        "item_a", "item_b", "baskets", (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (F.col("baskets") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
