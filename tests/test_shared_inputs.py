"""Jobs that follow their stored input: table folders, replaced data and very popular products."""

from __future__ import annotations

from revkit.plans import inputs, streams


def test_stream_reads_every_line_of_a_table_folder(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/review_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "review_lines.parquet"))
    from_folder = streams.stream_late_arrivals(spark, f"file://{tmp_path}")
    from_file = streams.stream_late_arrivals(spark, sf0001)
    assert from_folder.count() > 0
    assert sorted(from_folder.collect()) == sorted(from_file.collect())


def test_popular_product_is_split(spark, sf001, tmp_path):
    # Spark splits a partition along the tasks that wrote it, so the reviews need several files.
    spark.read.parquet(f"{sf001}/review_records.parquet").repartition(16).write.parquet(str(tmp_path / "review_records.parquet"))
    spark.read.parquet(f"{sf001}/product_records.parquet").write.parquet(str(tmp_path / "product_records.parquet"))
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.shuffle.partitions": "64",
             "spark.sql.files.openCostInBytes": "64m"}
    before = {k: spark.conf.get(k, None) for k in names}
    try:
        for k, v in names.items():
            spark.conf.set(k, v)
        joined = inputs.enriched(spark, str(tmp_path))
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
    assert plan.split("== Initial Plan ==")[0].count("struct<reviewerID") == 1
