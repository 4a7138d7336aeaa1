"""Exact de-duplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest.  A delivery of documents
is reduced to one row per digest, sort-merge anti-joined with the index, and what is new is
appended; the index side is never shuffled.  Only 32-byte digests move, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revkit.llm.common import ascii_lower, materialize


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256))


def open_index(spark: SparkSession, table: str, buckets: int, location: str | None = None) -> str:
    """Create the digest index ``table`` unless it exists, and return its name.

    ``location`` puts the files in a folder of the caller's choice; a later session that opens
    the same location finds the digests stored there.  ``buckets`` must not change afterwards.
    """
    where = f"LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {where}")
    return table


def deduplicate(docs: DataFrame, index: str, buckets: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Find the copies in a delivery of documents and add its new texts to the index.

    Returns one row per input row: ``doc_id``, ``digest``, ``keep_id`` (the document that
    stands for this text), ``group_size`` (rows of this delivery with this text) and ``kept``.
    Of equal new texts the row with the largest id stays; a text that the index already holds
    keeps its earlier document and drops every new copy.  That document itself stays whenever it
    is delivered again, so repeating a delivery gives the same result.  Of wholly equal rows one stays.  A
    null text equals an empty one; a null id sorts below all others.  An empty delivery gives
    an empty result.
    """
    spark = docs.sparkSession
    hashed = materialize(
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()), "digests")
    groups = materialize(
        hashed.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")),
        "digest-groups")
    stored = spark.table(index)
    new = groups.join(stored.select("digest").hint("merge"), "digest", "left_anti")
    # Written out first: its rows tell new texts from those that the index held before.
    new = materialize(new.select("digest", F.col("last.doc_id").alias("keep_id"), "last.row", "group_size"), "new-digests")
    (new.select("digest", "keep_id").repartition(buckets, "digest").sortWithinPartitions("digest")
     .write.insertInto(index))
    known = (groups.join(new.select("digest"), "digest", "left_anti")
             .join(stored.hint("merge"), "digest").select("digest", "keep_id", "group_size"))
    # The document that the index names may be delivered once more, after a stop for example.
    again = (hashed.join(known.select("digest", "keep_id"), "digest").filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
             .groupBy("digest").agg(F.max("row").alias("row")))
    known = known.join(again, "digest", "left").select("digest", "keep_id", "row", "group_size")
    # As a stored table this side has no layout of its own, so adaptive execution may split
    # the partition of a text that has very many copies.
    keepers = materialize(new.unionByName(known).withColumnRenamed("row", "keep_row"), "keepers")
    return (hashed.join(keepers, "digest")
            .select("doc_id", "digest", "keep_id", "group_size",
                    F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept")))


def drop_copies(docs: DataFrame, index: str, buckets: int, id_col: str = "doc_id",
                text_col: str = "text", bits: int = 1 << 26) -> DataFrame:
    """The documents that ``deduplicate`` keeps, with all their columns.

    Which documents go is stored first.  Their ids are marked in a bitmap of ``bits`` bits, small
    enough for every task: a document whose bit is not set stays where it is, and only the texts of
    the others are compared with the list.
    """
    # A null id takes part as the smallest number, so that it joins like any other.
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)))
    same = ["_id", "_digest"]
    judged = deduplicate(docs.withColumn(id_col, key), index, buckets, id_col, text_col)
    odd = materialize(judged.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
                      .agg(F.max("kept").alias("kept"), F.count("*").alias("n")).filter("NOT kept OR n > 1"), "copies")
    bit = F.pmod(F.xxhash64("_id"), F.lit(bits))
    bitmap = (odd.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), 1)), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    rows = (docs.select(F.struct("*").alias("_doc"), key.alias("_id")).withColumn("_bucket", F.bitmap_bucket_number(bit))
            .join(F.broadcast(bitmap), "_bucket", "left").withColumn("_marked", marked).drop("_bits", "_bucket"))
    listed = rows.filter("_marked").select("_doc", "_id", text_digest(F.col("_doc")[text_col]).alias("_digest"))
    stay = rows.filter("NOT _marked").select("_doc").unionByName(listed.join(odd.select(same), same, "left_anti").select("_doc"))
    repeated = odd.filter("kept")  # one text several times under one id
    if not repeated.isEmpty():
        stay = stay.unionByName(listed.join(repeated.select(same), same, "left_semi").dropDuplicates(same).select("_doc"))
    return stay.select("_doc.*")
