"""Jobs on orders: which products are bought together, and who buys how recently, often and much."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import sum_finite
from tillcast.operators.quantiles import ranked_values
from tillcast.session import checkpoint_root
from tillcast.sources.tables import read_table

#: Baskets with more parts than this are not paired part by part.
WIDE_BASKET = 1000


def _pairs(baskets: DataFrame) -> DataFrame:
    """``part_a < part_b`` once for each basket that holds both."""
    return (baskets.select("order", F.col("part").alias("part_a"))
            .join(baskets.select("order", F.col("part").alias("part_b")), "order")
            .where("part_a < part_b").select("part_a", "part_b"))


def _counted(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("orders_both"))


def shared_baskets(baskets: DataFrame, min_orders: int, wide: int = WIDE_BASKET) -> DataFrame:
    """``part_a, part_b, orders_both`` of all pairs that share at least ``min_orders`` baskets.

    ``baskets`` holds each ``order, part`` once.  Pairing up a very wide basket
    would grow with its square, although nearly all its pairs occur nowhere else.
    So in wide baskets only parts that are in ``min_orders`` of them are paired
    with each other.  A pair with a rarer part can only reach ``min_orders`` if a
    narrow basket holds it too; such pairs are looked up in the wide ones.
    """
    size = baskets.groupBy("order").agg((F.count(F.lit(1)) > wide).alias("wide"))
    sized = baskets.join(size, "order")
    narrow, broad = _counted(_pairs(sized.where("NOT wide"))), sized.where("wide").select("order", "part")
    spread = broad.groupBy("part").agg((F.count(F.lit(1)) < min_orders).alias("rare"))
    marked = broad.join(spread, "part")
    both = [narrow, _counted(_pairs(marked.where("NOT rare")))]
    for one, other in (("part_a", "part_b"), ("part_b", "part_a")):
        # A pair of two rare parts is looked up by its smaller part alone.
        second = marked if one == "part_a" else marked.where("NOT rare")
        both.append(_counted(
            narrow.select("part_a", "part_b").join(marked.where("rare").select("order", F.col("part").alias(one)), one)
            .join(second.select("order", F.col("part").alias(other)), ["order", other])))
    return (functools.reduce(DataFrame.unionByName, both).groupBy("part_a", "part_b")
            .agg(F.sum("orders_both").alias("orders_both")).where(F.col("orders_both") >= min_orders))


def market_basket(spark: SparkSession, base_dir: str, min_orders: int = 2) -> DataFrame:
    """Parts bought together in at least ``min_orders`` orders, and how much more often than by chance."""
    baskets = (read_table(spark, base_dir, "lineitem").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part"))
               .na.drop().distinct())
    parts = baskets.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    total = baskets.agg(F.count_distinct("order").alias("n_all"))
    both = shared_baskets(baskets.join(parts.select("part"), "part", "left_semi"), min_orders)
    joined = (both.join(parts.select(F.col("part").alias("part_a"), F.col("n").alias("orders_a")), "part_a")
              .join(parts.select(F.col("part").alias("part_b"), F.col("n").alias("orders_b")), "part_b")
              .crossJoin(F.broadcast(total)))  # one row
    n, a, b = (F.col(c).cast("double") for c in ("n_all", "orders_a", "orders_b"))
    return joined.select("part_a", "part_b", "orders_both", "orders_a", "orders_b",
                         (F.col("orders_both") / n).alias("support"), (F.col("orders_both") / a).alias("confidence_ab"),
                         (F.col("orders_both") / b).alias("confidence_ba"), (F.col("orders_both") * n / (a * b)).alias("lift"))


MARKET_BASKET_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
c AS (SELECT p, count(*) AS n FROM b GROUP BY p),
j AS (SELECT x.p AS part_a, y.p AS part_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY ALL HAVING count(*) >= 2),
t AS (SELECT count(DISTINCT o) AS n FROM b)
SELECT part_a, part_b, orders_both, ca.n AS orders_a, cb.n AS orders_b, orders_both / t.n AS support,
       orders_both / ca.n AS confidence_ab, orders_both / cb.n AS confidence_ba,
       orders_both * t.n / (ca.n * cb.n) AS lift
FROM j JOIN c ca ON ca.p = part_a JOIN c cb ON cb.p = part_b, t
"""

#: What is scored, turned so that more is better.
SCORES = {"recency_score": "-recency_days", "frequency_score": "order_count", "spend_score": "spend"}


def _score(value: Column, limits: Column) -> Column:
    """1 and one more for each fifth of the customers that ends in a worse value."""
    return (F.lit(1) + F.size(F.filter(limits, lambda x: x < value))).cast("int")


def customer_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend of each customer, scored 1 to 5 by how many do worse.

    A score rises where k fifths of all customers are strictly worse, so four
    values of each measure decide all scores.  They are found by rank without
    sorting the customers in one task.
    """
    orders = read_table(spark, base_dir, "orders").select("o_custkey", F.to_date("o_orderdate").alias("day"), "o_totalprice")
    orders = orders.where("o_custkey IS NOT NULL AND day IS NOT NULL")
    by_customer = orders.groupBy("o_custkey").agg(F.max("day").alias("last"), F.count(F.lit(1)).alias("order_count"),
                                                  sum_finite("o_totalprice").alias("spend"))
    checkpoint_root(spark)
    # Sums may differ in their last digit when computed again, which would part a value from its own limit.
    customers = (by_customer.crossJoin(F.broadcast(orders.agg(F.max("day").alias("newest"))))
                 .select("o_custkey", F.datediff("newest", "last").alias("recency_days"), "order_count", "spend").checkpoint())
    values = customers.select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("score"), F.expr(value).cast("double").alias("_v")) for name, value in SCORES.items()))).alias("x"))
    ranked = ranked_values(values.groupBy("x.score", "x._v").agg(F.count(F.lit(1)).alias("_c")), ["score"])
    last = F.explode(F.transform(F.array(*map(F.lit, range(1, 5))), lambda k: F.ceil(k * F.col("_n") / 5) - 1))
    limits = (ranked.select("score", "_v", "_lo", "_hi", last.alias("rank")).where("_lo <= rank AND rank < _hi")
              .groupBy().pivot("score", list(SCORES)).agg(F.collect_list("_v")))
    scored = customers.crossJoin(F.broadcast(limits)).select(  # one row of twelve numbers
        "o_custkey", "recency_days", "order_count", "spend",
        *(_score(F.expr(value).cast("double"), F.col(name)).alias(name) for name, value in SCORES.items()))
    return scored.withColumn("segment", F.concat(*SCORES))


CUSTOMER_SEGMENTATION_SQL = """
WITH o AS (SELECT o_custkey, CAST(o_orderdate AS DATE) AS d, o_totalprice AS p FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
c AS (SELECT o_custkey, CAST((SELECT max(d) FROM o) - max(d) AS INT) AS recency_days, count(*) AS order_count,
             coalesce(sum(p) FILTER (isfinite(p)), 0.0) AS spend FROM o GROUP BY ALL),
s AS (SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
             1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
             1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score FROM c)
SELECT *, concat(recency_score, frequency_score, spend_score) AS segment FROM s
"""
