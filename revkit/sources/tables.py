"""Reading raw tables and writing stored tables and reports.

Raw inputs are Parquet tables ``<base_dir>/<name>.parquet``.  Reads project the needed
columns right away so the scan's ReadSchema holds only those columns and later filters
reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_REVIEW_COLUMNS = [
    "reviewerID", "asin", "reviewerName", "reviewText", "summary", "overall", "vote",
    "verified", "reviewTime", "unixReviewTime", "style", "image",
]
RAW_PRODUCT_COLUMNS = [
    "asin", "title", "brand", "main_cat", "price", "tech1", "tech2", "rank", "similar_item",
    "description", "also_buy", "also_view", "category", "feature", "date",
]

#: Types of the raw records in JSON files, whose absent fields are null.
RAW_REVIEW_TYPES = ("reviewerID string, asin string, reviewerName string, reviewText string, summary string, overall double, "
                    "vote string, verified boolean, reviewTime string, unixReviewTime bigint, "
                    "style struct<format:string,color:string,size:string>, image array<string>")
RAW_PRODUCT_TYPES = ("asin string, title string, brand string, main_cat string, price string, tech1 string, tech2 string, "
                     "rank string, similar_item string, description array<string>, also_buy array<string>, "
                     "also_view array<string>, category array<string>, feature array<string>, date string")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan one stored table and keep only ``columns`` (all when None)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(table_path(base_dir, name) if fmt == "parquet" else f"{base_dir.rstrip('/')}/{name}")
    return df.select(*columns) if columns else df


def read_json(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """Read JSON lines with an explicit schema, or infer one when none is given."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish(spark: SparkSession, staging: str, final: str) -> None:
    """Move a completely written ``staging`` folder to ``final``.

    An existing ``final`` is first moved aside to ``<parent>/_replaced/<name>-<id>``; nothing
    is deleted.  Both steps are renames, atomic on HDFS and local disks.
    """
    fs, final_path = _hadoop_fs(spark, final)
    jvm = spark.sparkContext._jvm
    parent, _, name = final.rstrip("/").rpartition("/")
    if fs.exists(final_path):
        aside = jvm.org.apache.hadoop.fs.Path(f"{parent}/_replaced/{name}-{uuid.uuid4().hex[:12]}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(final_path, aside):
            raise RuntimeError(f"could not move {final} aside")
    fs.mkdirs(final_path.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final_path):
        raise RuntimeError(f"could not publish {final}")


def save_model(spark: SparkSession, model, path: str) -> None:
    """Save an MLlib model to ``path``, replacing an earlier one without deleting it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    model.write().save(staging)
    publish(spark, staging, path)


def write_table(df: DataFrame, store: str, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict | None = None) -> str:
    """Replace the table ``<store>/<name>`` with the rows of ``df``; returns the folder of its files.

    Every run writes a version folder of its own.  Only when that is complete does one empty
    marker file in ``_versions`` make it the current version, so a run stopped at any step leaves
    the earlier version readable, and no reader ever sees rows of two runs.  Nothing is renamed,
    which also suits object stores.  Earlier versions are kept for the owner of the store to
    remove.  Read the table with ``read_stored``.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex[:12]
    table = f"{store.rstrip('/')}/{name}"
    writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{table}/_{run}")
    set_current(spark, table, run)
    return f"{table}/_{run}"


def _versions(spark: SparkSession, table: str) -> list[str]:
    fs, markers = _hadoop_fs(spark, f"{table}/_versions")
    return sorted(f.getPath().getName() for f in fs.listStatus(markers)) if fs.exists(markers) else []


def set_current(spark: SparkSession, table: str, run: str) -> None:
    """Make a completely written version the current one of its table."""
    last = _versions(spark, table)[-1:] or ["0-"]
    fs, marker = _hadoop_fs(spark, f"{table}/_versions/{int(last[0].split('-')[0]) + 1:012d}-{run}")
    fs.create(marker, False).close()


def current_version(spark: SparkSession, store: str, name: str) -> str:
    """The folder that holds the current version of a stored table."""
    table = f"{store.rstrip('/')}/{name}"
    versions = _versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no table at {table}")
    return f"{table}/_{versions[-1].split('-')[1]}"


def read_stored(spark: SparkSession, store: str, name: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The current version of a table written by ``write_table``."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(current_version(spark, store, name))


CSV_REPORT_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Replace a report folder with one CSV file and a header row.

    Only for small, bounded reports (top-k lists): the rows pass through one task.  Text is
    quoted with ``"`` and quotes are doubled, so commas, quotes and newlines read back
    unchanged; leading and trailing spaces are kept; null is written as an empty field and
    the empty string as ``""``.  The report is written completely before it takes the place of
    an earlier one (see ``publish``).
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.format("csv").options(**CSV_REPORT_OPTIONS).save(staging)
    publish(df.sparkSession, staging, path.rstrip("/"))


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by ``export_csv`` back with its schema.

    An unquoted empty field reads as null and a quoted one as the empty string: the null
    marker is set to a character the reports never contain, so ``""`` is not mistaken for it.
    """
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("nullValue", "\u0001")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``query``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
