"""Tests for the library's SparkSession configuration."""


def test_large_query_reuses_codegen_cache_on_rerun(spark):
    compilation_metric = getattr(
        spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics"
    ).METRIC_COMPILATION_TIME()
    query = " UNION ALL ".join(
        f"SELECT id * {factor} FROM range(0, 1, 1, 1)" for factor in range(9000, 9110)
    )
    counts = [compilation_metric.getCount()]
    for _ in range(2):
        spark.sql(query).collect()
        counts.append(compilation_metric.getCount())
    assert counts[0] + 100 < counts[1] == counts[2]
