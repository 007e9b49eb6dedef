"""Tests for recovery from executor loss. Results must not depend on data held only by an executor."""

import pytest

from clickdex.plans.catalog import discover_queries
from clickdex.plans.definitions import load_query_sql
from clickdex.sources.scratch import truncate_lineage
from tests.support.compare import assert_same_result, run_sql


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", ["numbered_offset_listing", "ad_fatigue_curve"])
def test_range_partitioned_results_survive_executor_loss(
    spark, many_tasks, awkward_dir, name
):
    result_df = discover_queries()[name](spark, awkward_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_same_result(result_df, run_sql(awkward_dir, load_query_sql(name)))


def test_iteration_state_survives_executor_loss(spark):
    state_df = truncate_lineage(spark.range(100).groupBy("id").count())
    simulate_executor_loss(spark)
    assert state_df.count() == 100
