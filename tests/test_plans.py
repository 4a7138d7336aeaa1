"""Physical-plan checks: built-in expressions only, no unbounded single-partition window,
pruned scans."""

from __future__ import annotations

import re

import pytest

from revkit.plans import approx, dashboard, keyphrases, sentiment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (dashboard, "top_brands"), (dashboard, "category_issues"), (dashboard, "top_reviewers"),
    (dashboard, "top_reviewers_by_brand"), (dashboard, "product_rating_summary"),
    (dashboard, "review_quality_report"), (dashboard, "review_bursts"),
    (keyphrases, "keyphrase_pros_cons_all_products"), (keyphrases, "run_keyphrases"),
    (sentiment, "term_vocabulary"), (approx, "approx_top_review_terms"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_in_plan(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _unbounded_single_partition_windows(plan: str) -> list[str]:
    """Windows fed by a single-partition exchange whose input is not a bounded top-k or the
    one-row-per-partition offset table of the global numbering."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        below = lines[i + 1:i + 4]
        if not any("SinglePartition" in b for b in below):
            continue
        subtree = "\n".join(lines[i + 1:i + 8])
        if "TakeOrderedAndProject" in subtree or "_part" in subtree:
            continue
        found.append(line.strip())
    return found


@pytest.mark.parametrize("module,name", JOBS)
def test_unpartitioned_windows_only_above_a_bound(spark, sf001, module, name):
    assert _unbounded_single_partition_windows(_plan(getattr(module, name)(spark, sf001))) == []


def test_window_check_catches_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(1000).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unbounded_single_partition_windows(_plan(df))


def test_top_brands_reads_only_needed_columns(spark, sf001):
    plan = _plan(dashboard.top_brands(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "asin:string,overall:double" in schemas
    assert all("reviewText" not in s and "description" not in s for s in schemas)


def test_tf_idf_shuffles_no_text(spark, sf001):
    plan = _plan(sentiment.tf_idf_features(spark, sf001))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
