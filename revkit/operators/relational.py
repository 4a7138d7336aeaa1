"""Ordering, top-k and positions without funnelling unbounded data through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revkit.functions import keys
from revkit.session import checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based position column.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition keeps its own top k
    and only those candidates are merged, so the final numbering window sees at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial WindowGroupLimit before the
    shuffle, so even a group holding a third of all rows ships only k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def with_global_position(df: DataFrame, order: list[Column], position: str = "position",
                         start: int = 1, kind: str = "int") -> DataFrame:
    """Number all rows by ``order`` without a single-partition window.

    ``kind`` is the position's type; tables beyond two billion rows need ``bigint``.

    The rows are range-partitioned and sorted by Spark; each partition's rows are numbered
    locally with ``monotonically_increasing_id`` and shifted by the row count of the earlier
    partitions.  The offset table has one row per partition, a proven small size, so it is
    broadcast.  The tagged rows are checkpointed so both uses see the same layout.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    offsets = (tagged.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_mono0"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    return (tagged.join(F.broadcast(offsets.select("_part", "_mono0", "_offset")), "_part")
            .withColumn(position, (F.col("_offset") + F.col("_mono") - F.col("_mono0") + start).cast(kind))
            .drop("_part", "_mono", "_mono0", "_offset"))


def keyed_split(df: DataFrame, key: list[str], seed: int, weights: tuple[float, ...] = (0.8, 0.2),
                names: tuple[str, ...] = ("train", "test"), column: str = "split") -> DataFrame:
    """Label every row with a split chosen by a hash of its key, not by its partition.

    u = first 8 hex digits of md5('<seed>:' + key parts joined by '|') over 2**32; the
    weights cut [0, 1) into consecutive ranges.  Rows with equal keys share a side, and the
    result is the same under any partitioning or row order.
    """
    total = float(sum(weights))
    u = keys.unit_hash(seed, keys.key_text(*[F.col(c) for c in key]))
    label = F.lit(names[-1])
    edge = sum(weights[:-1]) / total
    for name, w in reversed(list(zip(names[:-1], weights[:-1]))):
        label = F.when(u < F.lit(edge), F.lit(name)).otherwise(label)
        edge -= w / total
    return df.withColumn(column, label)


def round_half_up(c: Column, digits: int) -> Column:
    """Exact half-up rounding of a decimal expression, returned as double."""
    return F.round(c, digits).cast("double")


def exact(c: Column, scale: int = 6) -> Column:
    """A double as an exact decimal (the value's shortest decimal text) for exact sums.

    Values of 1e20 or more, and NaN, are no plausible prices or ratings and would overflow a sum;
    they count as missing.
    """
    return F.when(F.abs(c) < 1e20, c.cast(f"decimal(38,{scale})"))


def count_rows(**frames: DataFrame) -> DataFrame:
    """Audit counts: one (name, n_rows) row per frame."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("name"), "n_rows")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
