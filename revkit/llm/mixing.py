"""Mixing sources of documents to target weights.

Every source gets a target in words.  Its documents are dealt by hash into small blocks, a
random permutation that needs no sort; the mix takes whole passes over the source and then
documents in block order until none that is left over fits.  How many blocks of each source go to which output
shard is settled by a splitting tree: each node deals its exact block quotas to two halves by
drawing without replacement (a multivariate hypergeometric draw), down to the shards.  The
shards then take disjoint ranges of each source's block sequence and are shuffled on their own.

Everything runs as DataFrame expressions.  Per document only its size and ids are moved; the
quotas are one row per source and shard.  What is settled in the end are small tables, from which
each document's copies follow where it lies, so texts move only once, to their shards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revkit.llm.common import WORD_PATTERN, materialize


def source_targets(sources: DataFrame, weights: tuple[float, ...], total_share: float, cap: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, have the ``weights`` in turn and share
    ``total_share`` times all words; no target exceeds ``cap`` times its source's size, and what
    is cut off is shared again by weight.  The common share per unit of weight that this settles
    on is the largest of those found when the sources are capped one after another, the ones
    that reach their cap first leading.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sources.withColumn("rank", F.row_number().over(order) - 1)
               .withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(float(cap))))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    unit = left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("unit", unit)
            .withColumn("target", F.least("most", F.max("unit").over(everything) * F.col("weight")))
            .select("source", "source_size", "rank", "target"))


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def shard_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's blocks to 2**levels shards: (``rank``, ``shard``, ``first``, ``blocks``).

    ``quotas`` has one row per source, ``rank`` and ``blocks``.  A node of the tree holds the
    quotas of its subtree as an array; its left half draws half of the node's blocks without
    replacement, one block after another (selection sampling), so every quota is met exactly.
    ``first`` is where the shard's range of the source's block sequence starts.
    """
    node = (quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "blocks"))), lambda q: q["blocks"]).alias("quota"))
            .select(F.lit(0).cast("bigint").alias("node"), "quota"))
    for level in range(levels):
        total = F.aggregate("quota", F.lit(0).cast("bigint"), lambda a, x: a + x)

        def deal(state: Column, quota: Column) -> Column:
            one = F.aggregate(
                F.when(quota > 0, F.sequence(F.lit(1).cast("bigint"), quota)).otherwise(F.array().cast("array<bigint>")),
                F.struct(state["need"].alias("need"), state["left"].alias("left"), F.lit(0).cast("bigint").alias("got")),
                lambda s, _: F.transform(F.array(
                    (_uniform(F.lit(seed), F.lit(level), F.col("node"), s["left"]) * s["left"] < s["need"]).cast("bigint")),
                    lambda hit: F.struct((s["need"] - hit).alias("need"), (s["left"] - 1).alias("left"),
                                         (s["got"] + hit).alias("got")))[0])
            return F.transform(F.array(one), lambda r: F.struct(
                r["need"].alias("need"), r["left"].alias("left"), F.concat(state["taken"], F.array(r["got"])).alias("taken")))[0]

        start = F.struct(F.floor(F.col("all") / 2).alias("need"), F.col("all").alias("left"),
                         F.array().cast("array<bigint>").alias("taken"))
        halves = (node.withColumn("all", total)
                  .withColumn("half", F.aggregate("quota", start, deal)["taken"]))
        node = (halves.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("half").alias("quota")),
            F.struct((F.col("node") * 2 + 1).alias("node"),
                     F.zip_with("quota", "half", lambda a, b: a - b).alias("quota")))).alias("n")).select("n.*"))
    dealt = node.select(F.col("node").alias("shard"), F.posexplode("quota").alias("rank", "blocks"))
    earlier = Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("first", F.coalesce(F.sum("blocks").over(earlier), F.lit(0).cast("bigint")))


def fill_rest(docs: DataFrame, rests: DataFrame, seed: int, at_once: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Choose documents in block order until no document left over fits into its source's rest.

    ``docs`` has ``rank``, ``block``, ``doc_id``, ``size`` and ``row``, ``rests`` the words to
    fill per ``rank``.  A document that does not fit is set aside for good, as the room only
    shrinks.  Blocks that fit as a whole are taken by their sums alone; where one does not, about
    ``at_once`` documents are tried one by one, which leaves so little room that few documents
    remain for the next turn.

    Returns the chosen single documents (``row``) and, per ``rank``, the ``spans`` of blocks of
    which all documents up to a size are chosen.
    """
    room = rests.select("rank", F.col("rest").alias("room"), F.lit(0).cast("bigint").alias("start"))
    singles, spans = [], []
    by_block = Window.partitionBy("rank").orderBy("block")
    in_order = F.array_sort(F.collect_list(F.struct("block", F.xxhash64(F.lit(seed + 1), "doc_id").alias("order"), "doc_id", "size", "row")))

    def take_if_fits(state: Column, doc: Column) -> Column:
        fits = doc["size"] <= state["free"]
        return F.struct((state["free"] - F.when(fits, doc["size"]).otherwise(0)).alias("free"),
                        F.when(fits, F.concat(state["rows"], F.array(doc["row"]))).otherwise(state["rows"]).alias("rows"))

    while True:
        left = docs.join(room, "rank").filter("size > 0 AND size <= room AND block >= start")
        sums = (left.groupBy("rank", "block", "room", "start").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
                .withColumn("upto", F.sum("words").over(by_block))
                .withColumn("tried", F.sum(F.when(F.col("upto") > F.col("room"), F.col("n")).otherwise(0)).over(by_block)))
        over = F.col("upto") > F.col("room")
        span = materialize(sums.groupBy("rank", "room", "start").agg(
            F.min(F.when(over, F.col("block"))).alias("first"),
            F.max(F.when(over & ((F.col("tried") == F.col("n")) | (F.col("tried") <= at_once)), F.col("block"))).alias("last"),
            (F.col("room") - F.coalesce(F.max(F.when(~over, F.col("upto"))), F.lit(0))).alias("free")), "spans")
        spans.append(span)
        tried = materialize(
            left.join(span.select("rank", "first", "last", "free"), "rank").filter("block BETWEEN first AND last")
            .groupBy("rank", "last", "free").agg(in_order.alias("docs"))
            .select("rank", "last", F.aggregate("docs", F.struct("free", F.array().cast("array<bigint>").alias("rows")), take_if_fits).alias("t"))
            .select("rank", "last", "t.*"), "tried")
        singles.append(tried.select(F.explode("rows").alias("row")))
        room = tried.filter("free > 0").select("rank", F.col("free").alias("room"), (F.col("last") + 1).alias("start"))
        if room.isEmpty():
            break
    all_spans = reduce(DataFrame.unionByName, spans).groupBy("rank").agg(F.collect_list(F.struct("start", "first", "room")).alias("spans"))
    return reduce(DataFrame.unionByName, singles), all_spans


def _word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def draw(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, cap: float = 2.0,
         levels: int = 4, block_docs: int = 256, seed: int = 17) -> Callable[[DataFrame], DataFrame]:
    """Settle the mix of ``sized``; the returned function adds each document's part in it.

    ``sized`` is stored and has ``doc_id``, ``source``, ``size`` and ``row``.  The function takes any
    frame with these columns of the same documents and joins it with small tables only: one row
    per source, and the few documents that were tried one by one.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.when(F.col("size") > 0, 1)).alias("n"))
    targets = source_targets(totals, weights, total_share, cap).join(
        totals.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    targets = materialize(
        targets.withColumn("block_count", F.greatest(F.lit(1), F.ceil(F.col("n") / block_docs)).cast("bigint"))
        .withColumn("passes", whole)
        .withColumn("rest", F.round("target").cast("bigint") - F.col("passes") * F.col("source_size")), "targets")

    plan = targets.select(F.col("source").alias("s"), "source_size", "rank", "target", "block_count", "passes", "rest")

    def deal(docs: DataFrame) -> DataFrame:
        return (docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("s"))).drop("s")
                .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("block_count"))))

    singles, spans = fill_rest(materialize(deal(sized), "blocks"), targets.filter("rest > 0"), seed)
    singles, spans = materialize(singles.withColumn("single", F.lit(1)), "singles"), materialize(spans, "all-spans")
    in_span = F.exists("spans", lambda s: (F.col("block") >= s["start"]) & (s["first"].isNull() | (F.col("block") < s["first"]))
                       & (F.col("size") <= s["room"]))
    again = (F.col("size") > 0) & (F.col("single").isNotNull() | F.coalesce(in_span, F.lit(False)))

    def choose(docs: DataFrame) -> DataFrame:
        return (deal(docs).join(F.broadcast(spans), "rank", "left").join(singles, "row", "left")
                .withColumn("again", again.cast("bigint")).drop("spans", "single"))

    # Sequence of a source: its whole passes, then the last pass, dealt to blocks of its own.
    last = choose(sized).groupBy("rank").agg(F.ceil(F.sum("again") / block_docs).cast("bigint").alias("last_count"))
    last = materialize(last, "last-blocks")
    quotas = targets.join(last, "rank").select("rank", (F.col("passes") * F.col("block_count") + F.col("last_count")).alias("blocks"))
    ranges = (shard_quotas(quotas, levels, seed).groupBy("rank")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "first"))), lambda r: r["first"]).alias("firsts")))
    per_source = materialize(ranges.join(last, "rank"), "shard-ranges")

    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("again")).otherwise(0).cast("bigint")
    turns = F.when(F.col("copies") > 0, F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)).otherwise(
        F.array().cast("array<bigint>"))
    place = F.when(F.col("again") > 0, F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("last_count")))
    shards = F.transform(turns, lambda t: F.size(F.filter("firsts", lambda f: f <= t * F.col("block_count") + F.when(
        t < F.col("passes"), F.col("block")).otherwise(F.col("place")))) - 1)
    return lambda docs: (choose(docs).join(F.broadcast(per_source), "rank").withColumn("copies", copies).withColumn("place", place)
                         .withColumn("taken", F.col("copies") * F.col("size")).withColumn("shards", shards))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """How often the mix takes each document, and into which shards.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words of its source that the mix wants), ``copies``, ``taken`` (``copies`` times
    the size), ``shards`` (one entry per copy) and ``row``, a number of the row.  Documents are taken
    whole: in the last pass those are chosen, in random order, that still fit, so a source misses its
    target by less than its smallest document left over.  A null source is a source of its own; null and blank texts have size 0 and are not taken.  Choices depend only on the rows and
    ``seed``, so reruns agree.  ``cap`` must be a whole number of passes or more than the share
    needs; an empty table gives an empty result.  ``options`` are those of ``draw``.
    """
    sized = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), _word_count(text_col).alias("size"),
                                    F.monotonically_increasing_id().alias("row")), "sizes")
    return draw(sized, **options)(sized).select("doc_id", "source", "size", "source_size", "target", "copies", "taken", "shards", "row")


def mixed_documents(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per taken copy, shard by shard.

    Each shard is in random order and fills as many partitions as its size asks for.  Rows are told
    apart by their place in a stored copy of ``docs``, so null and repeated ids do no harm.
    """
    stored = materialize(docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                     _word_count(text_col).alias("size"), F.monotonically_increasing_id().alias("row")), "mix-input")
    drawn = draw(stored.drop("_doc"), seed=seed, **options)(stored).filter("copies > 0")
    return (drawn.select("_doc", "doc_id", F.explode("shards").alias("_shard"))
            .withColumn("_order", F.xxhash64(F.lit(seed + 2), "doc_id", "_shard"))
            .repartitionByRange("_shard", "_order").sortWithinPartitions("_shard", "_order")
            .select("_doc.*"))
