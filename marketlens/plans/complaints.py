"""What buyers write when they are unhappy, and orders whose money does not add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.rollups import order_item_rollup, order_payment_rollup
from marketlens.sources.tables import Marketplace

WORD = r"\p{L}[\p{L}\p{M}]*"  # a letter, then letters and combining marks
LOW_SCORES, HIGH_SCORES = (1, 2), (4, 5)


def low_score_words_of(reviews: DataFrame) -> DataFrame:
    """Per word, how many low-score and high-score reviews contain it, and the ratio of the two shares.

    Reviews without words count nowhere.  Each review counts once per word.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    scored = reviews.select(F.col("review_score").isin(*LOW_SCORES).alias("low"), words.alias("words"), "review_score").where(
        F.col("review_score").isin(*LOW_SCORES, *HIGH_SCORES) & (F.size("words") > 0)
    )
    # The review itself is counted under a null word, which gives the totals in the same pass.
    each = scored.select("low", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
    counts = each.groupBy("word").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
    totals = counts.where("word is null").selectExpr("low_reviews as all_low", "high_reviews as all_high")
    share_low = F.col("low_reviews") / F.nullif("all_low", F.lit(0))
    share_high = F.col("high_reviews") / F.nullif("all_high", F.lit(0))
    # One row of totals meets every word.
    return counts.where("word is not null").crossJoin(F.broadcast(totals)).select(
        "word", "low_reviews", "high_reviews", (share_low / F.nullif(share_high, F.lit(0.0))).alias("ratio")
    )


def payment_reconciliation_of(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their lines, or that have only one of the two."""
    value = (F.col("total_item_price") + F.col("total_freight_value")).cast("decimal(21,2)")
    values = order_item_rollup(items).select("order_id", value.alias("order_total_value"))
    paid = order_payment_rollup(payments).select("order_id", F.col("total_payment_value").cast("decimal(20,2)").alias("total_payment_value"))
    both = orders.select("order_id", "order_status").join(values, "order_id", "left").join(paid, "order_id", "left")
    return both.where(~F.col("order_total_value").eqNullSafe(F.col("total_payment_value"))).select(
        "order_id", "order_status", "order_total_value", "total_payment_value",
        (F.col("total_payment_value") - F.col("order_total_value")).cast("decimal(22,2)").alias("difference"),
    )


# Jobs over a folder of tables.

def low_score_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_score_words_of(Marketplace(spark, base_dir).reviews)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Marketplace(spark, base_dir)
    return payment_reconciliation_of(m.orders, m.items, m.payments)
