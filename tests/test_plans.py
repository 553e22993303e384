"""Plan shapes that keep the jobs scalable: partial aggregation, no pair-producing joins, pruned scans."""

from __future__ import annotations

from refinery.jobs import cleaning, profiling
from refinery.operators import profile
from refinery.plans import layers
from refinery.plans import property_sales as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregations_merge_before_the_shuffle(spark, sf_small):
    for job in (profiling.profile_all_columns, profiling.audit_duplicate_rows, profiling.profile_value_counts,
                cleaning.silver_reconcile, profiling.profile_cardinality_estimate):
        plan = _plan(job(spark, sf_small))
        assert "partial_" in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_distinct_estimate_groups_by_value_bucket(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/property_sales_raw.parquet")
    plan = _plan(profile.cardinality_estimate(raw))
    assert "pmod(hash(value" in plan and "approx_count_distinct" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(profiling.profile_describe(spark, sf_small))
    assert "ReadSchema: struct<price:string>" in plan


def test_silver_rejects_use_one_pass(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/property_sales_raw.parquet")
    plan = _plan(P.silver_rejects(raw))
    assert "Generate inline" in plan and "Exchange" not in plan


def test_partitioned_layout_rebalances(spark, sf_small):
    snap = spark.read.parquet(f"{sf_small}/sales_silver_snapshot.parquet")
    keys, _ = layers.SILVER_LAYOUTS["foi_renovado_yr_renovated"]
    plan = _plan(snap.hint("rebalance", *keys))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan


def test_band_counts_clean_once(spark, sf_small):
    plan = _plan(cleaning.silver_band_counts(spark, sf_small))
    below = plan[plan.index("partial_count"):]
    assert "+- Filter" in plan and "+- Filter" not in below


def test_duplicate_rows_are_first_counted_by_hash(spark, sf_small):
    plan = _plan(profiling.audit_duplicate_rows(spark, sf_small))
    # Cells are grouped above the join only, which few rows pass.
    assert plan.rindex("HashAggregate(keys=[id") < plan.index("LeftSemi") < plan.index("HashAggregate(keys=[k1")
