"""Counting pairs of products that share reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.operators.relational import top_k

#: So many of the busiest reviewers are kept as bits of one number per product.
BUSIEST = 60


def pairs_by_reviewer(reviews: DataFrame, at_least: int = 2, block: int = 512) -> DataFrame:
    """(x, y, others, busy): each pair of products once for each reviewer that makes it.

    ``others`` is 1 if that is not one of the busiest reviewers, and ``busy`` counts the busiest
    reviewers that share the pair.  Products with fewer than ``at_least`` reviewers are left out first.  The pairs of a reviewer grow with the square of their products, and
    most pairs of a very busy one are shared with nobody.  So the busiest reviewers, those with more
    than ``block`` products, are bits of a number that each product carries: they are counted where
    a pair is made for another reviewer.  Pairs that only they share are made from the products that
    two of them have in common, once each.

    The products that meet are dealt into blocks of about ``block``, and each two blocks meet under a
    key of their own: very many pairs are made in many tasks, and every pair is made once.
    """
    links = reviews.select(F.col("reviewerID").alias("user"), F.col("asin").alias("product")).dropna().distinct()
    shared = links.groupBy("product").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= at_least)
    kept = links.join(shared.select("product"), "product", "left_semi")
    sizes = kept.groupBy("user").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    busiest = top_k(sizes.filter(F.col("n") > block), [F.desc("n"), F.asc("user")], BUSIEST if at_least > 1 else 0)
    marked = kept.join(F.broadcast(busiest.select("user", (F.col("position") - 1).alias("bit"))), "user", "left")
    masks = (marked.filter("bit IS NOT NULL").groupBy("product")
             .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("busy")))
    others = (marked.filter("bit IS NULL").join(masks, "product", "left")
              .select("user", F.lit(-1).alias("low"), F.lit(-1).alias("high"), "product", F.coalesce("busy", F.lit(0)).alias("busy")))
    bits = F.filter(F.sequence(F.lit(0), F.lit(BUSIEST - 1)), lambda bit: F.getbit("busy", bit) == 1)
    common = (masks.select("product", "busy", bits.alias("bits")).select("*", F.posexplode("bits").alias("at", "low"))
              .select(F.lit("").alias("user"), "low", F.explode(F.slice("bits", F.col("at") + 2, F.lit(BUSIEST))).alias("high"), "product", "busy"))
    group = ["user", "low", "high"]
    blocks = (sizes.select("user", F.lit(-1).alias("low"), F.lit(-1).alias("high"), "n")
              .unionByName(common.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
              .select(*group, F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    dealt = others.unionByName(common).join(blocks, group).withColumn("own", F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int"))
    left = dealt.select(*group, F.col("own").alias("first"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("second"),
                        F.col("product").alias("x"), F.col("busy").alias("busy_x"))
    right = dealt.select(*group, F.explode(F.sequence(F.lit(0), "own")).alias("first"), F.col("own").alias("second"),
                         F.col("product").alias("y"), F.col("busy").alias("busy_y"))
    both = F.col("busy_x").bitwiseAND(F.col("busy_y"))
    # Of all two busy reviewers that share a pair, the first two make it.
    makes = (F.col("low") < 0) | (both.bitwiseAND(F.expr("shiftleft(2L, high) - 1")) == F.expr("shiftleft(1L, low) + shiftleft(1L, high)"))
    return (left.join(right, [*group, "first", "second"])
            .filter(((F.col("first") < F.col("second")) | (F.col("x") < F.col("y"))) & makes)
            .select("x", "y", (F.col("low") < 0).cast("int").alias("others"), F.bit_count(both).alias("busy")))


def co_reviewed_products(reviews: DataFrame, at_least: int = 2, block: int = 512) -> DataFrame:
    """(product_a, product_b, n_reviewers) for products that ``at_least`` reviewers have both reviewed.

    ``product_a`` is the smaller key.  Pairs are counted before they are shuffled.
    """
    n_reviewers = F.count_if(F.col("others") == 1) + F.coalesce(F.max("busy"), F.lit(0))
    return (pairs_by_reviewer(reviews, at_least, block)
            .groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))
            .agg(n_reviewers.alias("n_reviewers")).filter(F.col("n_reviewers") >= at_least))
