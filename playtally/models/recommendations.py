"""Next-purchase product recommendations for each buyer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import utc
from playtally.functions.events import PURCHASE, is_event_type
from playtally.operators.lookup import LookupJoin, join_lookup
from playtally.operators.ordered import running_total, scan_rows
from playtally.sources.folders import materialize

_PRIOR_BUYERS = 20.0  # weight of the overall popularity prior in each buyer group, as a pseudo-count of buyers


def recommend_products(events: DataFrame, cutoff: date, places: int = 3) -> DataFrame:
    """Return each buyer's top unpurchased products with a place and score, using purchases before the cutoff.

    Buyers are grouped by their most purchased product. A product's score is the share of the buyer's group
    who bought it, smoothed toward its share among all buyers. For a buyer who owns n products, the top
    candidates are always within the first n + `places` of the group and overall rankings, so the cost
    scales with the number of purchases rather than with buyers times products.
    """
    user_products = materialize(
        events.filter(is_event_type(PURCHASE) & (utc.day("event_time") < cutoff))
        .filter("user_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("user_id", "product_id")
        .count()
    )
    products = materialize(
        user_products.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    product_join = LookupJoin.choose(user_products.select("product_id"), products)
    # Break ties in favour of the rarer product, which is a stronger signal of the buyer's preferences.
    top_product = F.max(F.struct("count", -F.col("buyers"), "product_id"))["product_id"]
    buyers = materialize(
        product_join.join(user_products, products, "product_id")
        .groupBy("user_id")
        .agg(
            F.concat(F.lit("likes "), top_product).alias("taste"),
            F.count("*").alias("owns"),
        )
    )
    prior = _PRIOR_BUYERS * F.col("buyers") / max(buyers.count(), 1)

    group_product_counts = (
        join_lookup(user_products, buyers, "user_id")
        .groupBy("taste", "product_id")
        .count()
    )
    smoothed_counts = (
        product_join.join(group_product_counts, products, "product_id")
        .select(
            F.col("taste").alias("ranking"),
            "product_id",
            (F.col("count") + prior).alias("evidence"),
        )
        .union(products.select(F.lit("overall"), "product_id", prior))
    )
    sortable = smoothed_counts.withColumn("weakness", -F.col("evidence"))
    rankings = materialize(
        scan_rows(
            sortable,
            ["ranking"],
            ["weakness", "product_id"],
            rank=running_total(F.lit(1)),
        )
    )

    candidate_ranks = buyers.withColumn(
        "ranking", F.explode(F.array("taste", F.lit("overall")))
    ).withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("owns") + places)))
    user_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("evidence"), "product_id")
    )
    top_candidates = (
        join_lookup(candidate_ranks, rankings, "ranking", "rank")
        .filter("product_id IS NOT NULL")
        .groupBy("user_id", "product_id")
        .agg(F.max("evidence").alias("evidence"))
        .join(user_products, ["user_id", "product_id"], "left_anti")
        .withColumn("place", user_rank)
        .filter(F.col("place") <= places)
    )
    group_sizes = join_lookup(
        buyers, buyers.groupBy("taste").agg(F.count("*").alias("group_size")), "taste"
    )
    score = F.col("evidence") / (F.col("group_size") + _PRIOR_BUYERS)
    return top_candidates.join(group_sizes, "user_id").select(
        "user_id", "place", "product_id", score.alias("score")
    )
