"""Customer reviews against delivery outcomes.

Reviews are loaded into the warehouse with every other table; this module
relates them to how each order was delivered. A review id that recurs on a
second identical row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import round_ratio
from orderlens.functions.frames import sort_bounded
from orderlens.operators.orders import ORDERS_TRANSFORMED_SQL


def delivery_status():
    """``undelivered``, ``late`` or ``on_time`` from an order's flags."""
    return (F.when(F.col("delivered_flag") == 0, F.lit("undelivered"))
            .when(F.col("late_delivery_flag") == 1, F.lit("late"))
            .otherwise(F.lit("on_time")))


def review_scores_by_delivery(ot: DataFrame, reviews: DataFrame, low_score: int = 2) -> DataFrame:
    """Orders, reviewed orders, reviews, mean score and share of low scores per delivery status.

    Reviews without a score, and reviews of orders not in the per-order
    table, are left out. ``low_score_pct`` is the percent of reviews scoring
    ``low_score`` or less, rounded half away from zero to two places.
    Reviews are reduced to one row per order before the join.
    """
    scored = (reviews.filter(F.col("review_score").isNotNull())
              .select("review_id", "order_id", "review_score").distinct())
    per_order = scored.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_sum"),
        F.count_if(F.col("review_score") <= low_score).alias("_low"))
    joined = ot.select("order_id", delivery_status().alias("delivery_status")).join(per_order, "order_id", "left")
    return (joined.groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("_n").alias("reviewed_orders"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("reviews"),
                 F.try_divide(F.sum("_sum").cast("double"), F.sum("_n")).alias("avg_score"),
                 round_ratio(F.lit(100) * F.sum("_low"), F.sum("_n")).alias("low_score_pct"))
            .transform(sort_bounded, "delivery_status"))


def review_complaint_words(reviews: DataFrame, low: int = 2) -> DataFrame:
    """How many reviews hold each word, how many of those score ``low`` or less, and the lift of that share.

    A word is a run of letters and accents in lower case, and counts once per
    review. The lift is NULL when no review is low. Repeated reviews count once.
    """
    rated = reviews.select("review_id", "review_score", "review_comment_message").filter(
        "review_score is not null and review_comment_message is not null").distinct()
    is_low = F.col("review_score") <= low
    total = rated.agg(F.count(F.lit(1)).alias("reviews"), F.count_if(is_low).alias("low")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    found = rated.select(F.explode(words).alias("word"), is_low.cast("int").alias("low")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
    share = total.low / total.reviews if total.low else None
    return found.withColumn("lift", F.col("low_reviews") / F.col("reviews") / F.lit(share).cast("double"))


REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH rated AS (
  SELECT DISTINCT review_id, review_score <= 2 AS low, review_score, review_comment_message AS message FROM order_reviews
  WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
), words AS (
  SELECT low, unnest(list_distinct(regexp_extract_all(lower(message), '[\p{L}\p{M}]+'))) AS word FROM rated
)
SELECT word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews,
       count(*) FILTER (low) / count(*) / nullif((SELECT avg(CAST(low AS INT)) FROM rated), 0) AS lift
FROM words GROUP BY word"""

REVIEW_SCORES_BY_DELIVERY_SQL = f"""
WITH orders_transformed AS ({ORDERS_TRANSFORMED_SQL}),
scored AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score IS NOT NULL),
per_order AS (SELECT order_id, COUNT(*) AS n, SUM(review_score) AS s,
                     COUNT(*) FILTER (WHERE review_score <= 2) AS low FROM scored GROUP BY 1)
SELECT CASE WHEN delivered_flag = 0 THEN 'undelivered' WHEN late_delivery_flag = 1 THEN 'late'
            ELSE 'on_time' END AS delivery_status,
       COUNT(*) AS orders, COUNT(p.n) AS reviewed_orders, COALESCE(SUM(p.n), 0) AS reviews,
       CAST(SUM(p.s) AS DOUBLE) / NULLIF(SUM(p.n), 0) AS avg_score,
       CASE WHEN SUM(p.n) > 0 THEN ((200 * 100 * SUM(p.low) + SUM(p.n)) // (2 * SUM(p.n))) / 100.0 END
         AS low_score_pct
FROM orders_transformed o LEFT JOIN per_order p USING (order_id)
GROUP BY 1 ORDER BY 1"""
