"""Intermediate tables are written without leaving shuffle files or changed settings behind."""

from tillwright.session import DROP_SHUFFLE_FILES, dropped_shuffle_files, materialize, run_concurrently


def test_setting_returns_after_nested_and_concurrent_writes(spark):
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    with dropped_shuffle_files(spark):
        assert spark.conf.get(DROP_SHUFFLE_FILES) == "true"
        materialize(spark.range(3), "nested")
        assert spark.conf.get(DROP_SHUFFLE_FILES) == "true"
    run_concurrently(*[lambda: materialize(spark.range(5), "concurrent")] * 4)
    assert spark.conf.get(DROP_SHUFFLE_FILES) == before


def test_a_table_can_be_written_twice(spark):
    counts = spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count()
    first, second = materialize(counts, "first"), materialize(counts, "second")
    assert sorted(first.collect()) == sorted(second.collect()) == sorted(counts.collect())
