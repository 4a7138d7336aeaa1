"""Co-purchase graph analytics as iterative DataFrame jobs.

The graph has string vertex ids (one vertex per distinct id) and directed ``also_buy``
edges that keep repeats and self-loops.  Every iterative algorithm here carries only the
state it needs between rounds, caches each round, and writes a reliable checkpoint every few
rounds so that a lost executor recomputes at most those rounds and the plan never grows
with the number of iterations.

Skew: the thirty accessory hubs appear on a large share of edges.  Messages are summed with
``groupBy`` (map-side partial aggregation), and joins of edges to per-vertex state rely on
adaptive execution to split the hub partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revkit.operators.relational import with_global_position
from revkit.session import checkpoint_dir

NO_TITLE = "No Title"


def product_vertices(products: DataFrame) -> DataFrame:
    """Catalogue products plus products only named in catalogue ``also_buy`` lists.

    Catalogue vertices carry the least non-null title (``No Title`` if none) and the least
    non-null category of their listings; the others carry nulls.
    """
    catalogue = products.filter(F.col("product_id").isNotNull())
    listed = (catalogue.groupBy(F.col("product_id").alias("id"))
              .agg(F.min("title").alias("title"), F.min("main_cat").alias("main_cat"))
              .select("id", F.lit(True).alias("in_catalog"),
                      F.coalesce("title", F.lit(NO_TITLE)).alias("title"), "main_cat"))
    named = (catalogue.select(F.explode("also_buy").alias("id")).filter(F.col("id").isNotNull()).distinct()
             .join(listed.select("id").hint("merge"), "id", "left_anti")
             .select("id", F.lit(False).alias("in_catalog"), F.lit(None).cast("string").alias("title"),
                     F.lit(None).cast("string").alias("main_cat")))
    return listed.unionByName(named)


def product_edges(products: DataFrame) -> DataFrame:
    """One directed edge per non-null ``also_buy`` element of every catalogue listing."""
    return (products.filter(F.col("product_id").isNotNull())
            .select(F.col("product_id").alias("src"), F.explode("also_buy").alias("dst"))
            .filter(F.col("dst").isNotNull()))


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In- and out-degree of every vertex, counting edge rows and distinct neighbours."""
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.countDistinct("dst").alias("distinct_out"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.countDistinct("src").alias("distinct_in"))
    return (vertices.select("id").join(out_deg, "id", "left").join(in_deg, "id", "left")
            .select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                            for c in ["out_degree", "in_degree", "distinct_out", "distinct_in"]]))


def _keep(df: DataFrame, step: int, every: int) -> DataFrame:
    """Cache a round's state; every ``every`` rounds cut the lineage with a reliable checkpoint."""
    if every and step % every == 0:
        return df.checkpoint(eager=True)
    return df.cache()


def _release_before_checkpoint(held: list, current: DataFrame, step: int, every: int) -> list:
    """Track cached round states; once a round is checkpointed, earlier caches are released."""
    if every and step % every == 0:
        for df in held:
            df.unpersist()
        return []
    return held + [current]


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with their multiplicity and share of the source's out-edges."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return pairs.join(out_deg, "src").select("src", "dst", "mult", (F.col("mult") / F.col("out_degree")).alias("share"))


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = 0.001, reset: float = 0.15,
             max_rounds: int = 500, checkpoint_every: int = 4) -> DataFrame:
    """PageRank run until no vertex changes by more than ``tol``.

    Every vertex starts with rank = delta = ``reset``.  Each round, vertices whose delta
    exceeds ``tol`` send ``delta * mult / out_degree`` along their distinct out-edges; a
    receiver's new delta is ``(1 - reset) * sum`` and is added to its rank; others get delta 0.
    Only the receivers of each round are carried to the next.  Ranks are finally scaled to
    sum to the vertex count.  Raises if ``max_rounds`` rounds do not converge.

    Rounds are planned lazily and run ``checkpoint_every`` at a time: the last of them is
    checkpointed (one job computes all of them), then convergence is checked on that
    checkpoint.  Rounds after convergence receive nothing and add nothing, so checking only
    at checkpoints never changes the result.  The weighted edges are partitioned by source
    once and kept, so rounds shuffle only ranks.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    vertices = vertices.select("id").checkpoint(eager=True)
    w = weighted_edges(edges).select("src", "dst", "share").checkpoint(eager=True).repartition("src").persist()
    delta = vertices.select("id", F.lit(reset).alias("delta"))
    ranks = delta.select("id", F.col("delta").alias("rank"))
    pending = []
    rounds = 0
    while True:
        if rounds % checkpoint_every == 0:
            # Fold the finished rounds into the running ranks so plans never grow.
            if pending:
                folded = ranks.unionByName(reduce(DataFrame.unionByName, [p.withColumnRenamed("delta", "rank")
                                                                          for p in pending]))
                ranks = folded.groupBy("id").agg(F.sum("rank").alias("rank")).checkpoint(eager=True)
                for p in pending:
                    p.unpersist()
                pending = []
            if delta.filter(F.col("delta") > tol).limit(1).count() == 0:
                break
            if rounds >= max_rounds:
                raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
        rounds += 1
        active = delta.filter(F.col("delta") > tol)
        received = (active.join(w, active["id"] == w["src"])
                    .groupBy(F.col("dst").alias("id"))
                    .agg(((1.0 - reset) * F.sum(F.col("delta") * F.col("share"))).alias("delta")))
        delta = _keep(received, rounds, checkpoint_every)
        pending.append(delta)
    total, n = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
    if not n:
        return ranks
    return ranks.select("id", (F.col("rank") * F.lit(float(n) / float(total))).alias("rank"))


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    return (df.filter(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200,
                         checkpoint_every: int = 2) -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id.

    Alternates the large-star and small-star operations (Kiveris et al., 2014) on undirected
    edges (u < v) until the edges form stars: every vertex has at most one smaller neighbour
    and no star centre has a smaller neighbour.  Each centre is then its component's smallest
    id.  The number of rounds grows with the log of the component size, not its diameter, so
    long chains resolve quickly.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    vertices = vertices.select("id").checkpoint(eager=True)
    e = _canonical(edges, "src", "dst").checkpoint(eager=True)
    rounds = 0
    held = []
    while True:
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")
        # Large star: every vertex links its larger neighbours to the least vertex it sees.
        adj = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
            e.select(F.col("v").alias("a"), F.col("u").alias("b")))
        least_seen = adj.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Duplicate edges here are harmless: the small-star step aggregates and de-duplicates.
        large = (adj.filter(F.col("b") > F.col("a")).join(least_seen, "a")
                 .filter(F.col("b") != F.col("m")).select(F.least("b", "m").alias("u"), F.greatest("b", "m").alias("v")))
        # Small star: every vertex links itself and its smaller neighbours to the least of them.
        smaller = large.groupBy(F.col("v").alias("x")).agg(F.min("u").alias("m"))
        linked = (large.join(smaller, large["v"] == smaller["x"]).select(F.col("u").alias("x"), "m")
                  .unionByName(smaller.select("x", "m")))
        e = _keep(_canonical(linked, "x", "m"), rounds, checkpoint_every)
        held = _release_before_checkpoint(held, e, rounds, checkpoint_every)
        # Stars are reached when no vertex has two smaller neighbours and no centre has one.
        parents = e.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        multi_parent = parents.filter(F.col("n") > 1).select(F.lit(1).alias("bad"))
        centre_is_child = (e.select(F.col("u").alias("v"))
                           .join(parents.select("v"), "v", "left_semi").select(F.lit(1).alias("bad")))
        if multi_parent.unionByName(centre_is_child).limit(1).count() == 0:
            break
    parent = e.select(F.col("v").alias("id"), F.col("u").alias("component"))
    return (vertices.select("id").join(parent, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def label_propagation(vertices: DataFrame, edges: DataFrame, steps: int = 5,
                      checkpoint_every: int = 2) -> DataFrame:
    """Synchronous label propagation for exactly ``steps`` steps.

    Every edge row votes in both directions for the label at its other end (a self-loop
    votes twice for its own vertex's label).  All vertices adopt their most-voted label at
    once, ties to the smallest label; a vertex without votes keeps its label.  Votes are
    summed per (vertex, label) with map-side partial aggregation over distinct weighted
    edges, and the winner is a ``min`` over (-votes, label) structs, which also aggregates
    partially.

    Neither side of these joins has a bound, and sizes estimated from compressed files are far too
    small, so they are sort-merge joins and nothing is collected for a broadcast.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    w = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).checkpoint(eager=True)
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    held = []
    for step in range(1, steps + 1):
        to_src = (w.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("lab")).hint("merge"), "dst")
                  .select(F.col("src").alias("id"), "lab", "mult"))
        to_dst = (w.join(labels.select(F.col("id").alias("src"), F.col("label").alias("lab")).hint("merge"), "src")
                  .select(F.col("dst").alias("id"), "lab", "mult"))
        votes = to_src.unionByName(to_dst).groupBy("id", "lab").agg(F.sum("mult").alias("votes"))
        best = votes.groupBy("id").agg(F.min(F.struct((-F.col("votes")).alias("neg"), F.col("lab"))).alias("b")) \
            .select("id", F.col("b.lab").alias("new_label"))
        nxt = labels.join(best.hint("merge"), "id", "left").select("id", F.coalesce("new_label", "label").alias("label"))
        labels = _keep(nxt, step, checkpoint_every)
        held = _release_before_checkpoint(held, labels, step, checkpoint_every)
    return labels.select("id", F.col("label").alias("community"))


def largest_component(components: DataFrame, vertices: DataFrame) -> DataFrame:
    """Vertex, catalogue and component counts and the largest component (ties: smaller label)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    top = sizes.agg(F.min(F.struct((-F.col("size")).alias("neg"), F.col("component"))).alias("t"),
                    F.count(F.lit(1)).alias("n_components"))
    counts = vertices.agg(F.count(F.lit(1)).alias("n_vertices"), F.count_if("in_catalog").alias("n_catalog"))
    row_top = top.first()
    row_counts = counts.first()
    t = row_top["t"]
    return vertices.sparkSession.createDataFrame(
        [(row_counts["n_vertices"], row_counts["n_catalog"], row_top["n_components"],
          -t["neg"] if t else None, t["component"] if t else None)],
        "n_vertices bigint, n_catalog bigint, n_components bigint, largest_size bigint, largest_component string")


def clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, n_neighbors, n_triangles, clustering) of every vertex in the simple undirected graph.

    ``clustering`` is the share of pairs of neighbours that are neighbours themselves, null with
    fewer than two neighbours.  Every link is kept at its end with fewer neighbours.  No vertex then
    keeps more links than the square root of twice their number, so a hub's pairs are never listed,
    yet every triangle is found once.
    """
    checkpoint_dir(edges.sparkSession)
    links = _canonical(edges, "src", "dst").checkpoint(eager=True)
    degree = (links.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id")
              .agg(F.count(F.lit(1)).alias("n_neighbors")).checkpoint(eager=True))
    ends = (links.join(degree.select(F.col("id").alias("u"), F.struct("n_neighbors", "id").alias("a")), "u")
            .join(degree.select(F.col("id").alias("v"), F.struct("n_neighbors", "id").alias("b")), "v"))
    kept = ends.select(F.least("a", "b")["id"].alias("at"), F.greatest("a", "b")["id"].alias("to"))
    wedges = (kept.withColumnRenamed("to", "u").join(kept.withColumnRenamed("to", "v"), "at").filter(F.col("u") < F.col("v")))
    triangles = (wedges.join(links, ["u", "v"]).select(F.explode(F.array("at", "u", "v")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles")))
    n, found = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_neighbors", "n_triangles"))
    return (vertices.select("id").join(degree, "id", "left").join(triangles, "id", "left")
            .select("id", n.alias("n_neighbors"), found.alias("n_triangles"))
            .withColumn("clustering", F.when(F.col("n_neighbors") > 1, 2 * F.col("n_triangles") / (F.col("n_neighbors") * (F.col("n_neighbors") - 1)))))


def rank_by_price(ranks: DataFrame, products: DataFrame, bands: int = 10) -> DataFrame:
    """Vertex ranks summed up in ``bands`` price bands of equal size, band 1 the cheapest.

    A product's price is the lowest of its listings; products without a finite price are left out.
    Where the products do not divide evenly, the first bands hold one more.
    """
    price = F.when(~F.isnan("price") & (F.abs("price") != float("inf")), F.col("price"))
    prices = products.groupBy(F.col("product_id").alias("id")).agg(F.min(price).alias("price")).filter("price IS NOT NULL")
    placed = with_global_position(ranks.join(prices, "id"), [F.asc("price"), F.asc("id")], "place", 0, "bigint")
    n = placed.count()
    size, larger = n // bands, n % bands
    edge = larger * (size + 1)
    band = (F.when(F.col("place") < edge, F.floor(F.col("place") / (size + 1)))
            .otherwise(larger + F.floor((F.col("place") - edge) / max(size, 1))) + 1)
    sums = placed.groupBy(band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n_products"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("rank").alias("mean_rank"), F.sum("rank").alias("total"))
    return sums.select("band", "n_products", "min_price", "max_price", "mean_rank",
                       (F.col("total") / F.sum("total").over(Window.partitionBy())).alias("rank_share"))
