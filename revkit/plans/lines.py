"""Jobs over delivered text lines: conversion to strict JSON records and typed parsing."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revkit.session import fresh_path, path_exists, work_path
from revkit.sources import lines as L
from revkit.sources.tables import current_version, read_stored, read_table, write_table


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_lines", ["line_id", "source_file", "arrived_at", "line"])


def classified_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.classify_lines(raw_lines(spark, base_dir))


def convert_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record lines as strict JSON, redelivered copies included.

    Also stores them by kind, and the rejected lines with their count; see ``write_converted``.
    """
    write_converted(spark, base_dir, work_path(spark, "converted-" + hashlib.sha1(base_dir.encode()).hexdigest()[:12]))
    return L.records(classified_lines(spark, base_dir)).select("line_id", "source_file", "kind", "record")


def write_converted(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write records as JSON-lines folders per kind and rejected lines to ``quarantine``.

    Each output replaces an earlier one atomically (see ``write_table``).

    Returns (output, n_rows) for kept review records, kept catalogue records and rejected
    lines, counted from what was written.
    """
    return _write_classified(classified_lines(spark, base_dir), out_dir or fresh_path(spark, "converted"))


def _write_classified(lines: DataFrame, out_dir: str) -> DataFrame:
    spark, out = lines.sparkSession, out_dir.rstrip("/")
    classified = lines.cache()
    write_table(L.records(classified).select("record", "kind"), out, "records", fmt="text", partition_by=["kind"])
    write_table(L.rejected(classified), out, "quarantine")
    counts = [(f"records/{k}", written_records(spark, out, k).count()) for k in ("review", "catalogue")]
    counts.append(("quarantine", read_stored(spark, out, "quarantine", "line_id bigint").count()))
    classified.unpersist()
    return spark.createDataFrame(counts, "output string, n_rows bigint")


def written_records(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The records of one kind (column ``record``) from the JSON-lines files of ``write_converted``."""
    path = f"{current_version(spark, out_dir, 'records')}/kind={kind}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "record string")
    return spark.read.text(path).withColumnRenamed("value", "record")


def records_of_files(spark: SparkSession, base_dir: str, prefix: str) -> DataFrame:
    """Records of the delivery files whose name starts with ``prefix``; other lines are not parsed."""
    return L.records(L.classify_lines(raw_lines(spark, base_dir).filter(F.col("source_file").startswith(prefix))))


def parse_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_reviews(records_of_files(spark, base_dir, "reviews_"))


def parse_catalog_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_catalogue(records_of_files(spark, base_dir, "meta_"))


def convert_text_files(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Convert raw record files (plain or gzip text, one record per line) to strict JSON lines.

    Every line of every file under ``source`` is classified; records are written as
    JSON-lines folders per kind (``reviews_*`` files are reviews, others catalogue) and the
    rest to ``quarantine`` with the reason.  Gzip files do not split, so parallelism comes
    from the number of files.  Returns (output, n_rows) counted from what was written.
    """
    raw = spark.read.text(source).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(F.input_file_name(), "([^/]+)$", 1).alias("source_file"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.col("value").alias("line"))
    return _write_classified(L.classify_lines(raw), out_dir)


def infer_record_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields and types that delivered records really hold, so that drift shows before a load."""
    return L.infer_schema(L.records(classified_lines(spark, base_dir)))
