"""Co-purchase graph jobs: graph building, influence, connectivity and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revkit.operators import graph as G
from revkit.operators.pairs import co_reviewed_products
from revkit.operators.relational import top_k, top_k_per_group
from revkit.plans import inputs
from revkit.session import checkpoint_dir, fresh_path
from revkit.sources.tables import read_stored, write_table


def _graph(spark: SparkSession, base_dir: str, materialise: bool = False) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges of the co-purchase graph.

    Iterative jobs pass ``materialise=True``: the catalogue columns the graph needs are then
    checkpointed once, so building vertices and edges does not clean the catalogue and
    scan the reviews twice.
    """
    products = inputs.products(spark, base_dir).select("product_id", "title", "main_cat", "also_buy")
    if materialise:
        checkpoint_dir(spark)
        products = products.checkpoint(eager=True)
    return G.product_vertices(products), G.product_edges(products)


def product_graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _graph(spark, base_dir)[0]


def product_graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _graph(spark, base_dir)[1]


def also_buy_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.degrees(*_graph(spark, base_dir))


def category_co_purchase_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge counts between the categories of their endpoints (null category is a value)."""
    vertices, edges = _graph(spark, base_dir)
    cats = vertices.select("id", "main_cat")
    return (edges.join(cats.select(F.col("id").alias("src"), F.col("main_cat").alias("src_cat")), "src", "left")
            .join(cats.select(F.col("id").alias("dst"), F.col("main_cat").alias("dst_cat")), "dst", "left")
            .groupBy("src_cat", "dst_cat")
            .agg(F.count(F.lit(1)).alias("n_edges"), F.countDistinct("src").alias("n_src")))


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.pagerank(*_graph(spark, base_dir, materialise=True))


def _catalogue_ranks(vertices: DataFrame, ranks: DataFrame) -> DataFrame:
    return (ranks.join(vertices.filter("in_catalog"), "id")
            .select(F.col("id").alias("product_id"), "title", "main_cat", "rank",
                    F.round("rank", 6).alias("rank6")))


def top_influential(vertices: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    ranked = _catalogue_ranks(vertices, ranks)
    return top_k(ranked, [F.desc("rank6"), F.asc("product_id")], k).select("position", "product_id", "title", "rank")


def top_influential_products(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, base_dir, materialise=True)
    return top_influential(vertices, G.pagerank(vertices, edges))


def pagerank_leaders_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, base_dir, materialise=True)
    ranked = _catalogue_ranks(vertices, G.pagerank(vertices, edges))
    return (top_k_per_group(ranked, ["main_cat"], [F.desc("rank6"), F.asc("product_id")], 5)
            .select("main_cat", "position", "product_id", "title", "rank"))


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.connected_components(*_graph(spark, base_dir, materialise=True))


def largest_component(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, base_dir, materialise=True)
    return G.largest_component(G.connected_components(vertices, edges), vertices)


def label_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.label_propagation(*_graph(spark, base_dir, materialise=True))


def top_communities_of(vertices: DataFrame, labels: DataFrame, k: int = 3) -> DataFrame:
    sizes = (labels.join(vertices.filter("in_catalog").select("id").hint("merge"), "id")
             .groupBy("community").agg(F.count(F.lit(1)).alias("size")))
    return top_k(sizes, [F.desc("size"), F.asc("community")], k).select("position", "community", "size")


def community_members_of(vertices: DataFrame, labels: DataFrame, k: int = 3, n: int = 10) -> DataFrame:
    top = top_communities_of(vertices, labels, k).select("position", "community")
    members = (labels.join(vertices.filter("in_catalog").select("id", "title").hint("merge"), "id")
               .join(F.broadcast(top), "community"))
    return (top_k_per_group(members, ["community"], [F.asc("id")], n, position="member_position")
            .select("position", "community", "member_position", F.col("id").alias("product_id"), "title"))


def top_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, base_dir, materialise=True)
    return top_communities_of(vertices, G.label_propagation(vertices, edges))


def community_members(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, base_dir, materialise=True)
    return community_members_of(vertices, G.label_propagation(vertices, edges))


def graph_reports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All graph reports from one build of the graph and one run of each algorithm."""
    vertices, edges = _graph(spark, base_dir, materialise=True)
    ranks = G.pagerank(vertices, edges)
    components = G.connected_components(vertices, edges)
    labels = G.label_propagation(vertices, edges)
    size = spark.createDataFrame(
        [(vertices.filter("in_catalog").count(), edges.count())], "n_catalog_vertices bigint, n_edges bigint")
    return {
        "graph_size": size,
        "top_influential_products": top_influential(vertices, ranks),
        "largest_component": G.largest_component(components, vertices),
        "top_communities": top_communities_of(vertices, labels),
        "community_members": community_members_of(vertices, labels),
    }


def run_graph(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the graph, store every report under ``out_dir`` (see ``read_stored``), return the top products."""
    out = out_dir or fresh_path(spark, "graph")
    reports = graph_reports(spark, base_dir)
    for name, df in reports.items():
        write_table(df, out, name)
    return read_stored(spark, out, "top_influential_products", reports["top_influential_products"].schema)


def co_reviewed_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products with common reviewers: a second co-purchase signal beside also_buy."""
    return co_reviewed_products(inputs.raw_reviews(spark, base_dir, ["reviewerID", "asin"]))


def co_purchase_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each product's co-purchase neighbours are linked among themselves."""
    return G.clustering(*_graph(spark, base_dir, materialise=True))


def centrality_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank by price level: are cheap products the connectors of the co-purchase graph?"""
    return G.rank_by_price(pagerank(spark, base_dir), inputs.products(spark, base_dir).select("product_id", "price"))
