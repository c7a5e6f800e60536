"""Test that tables derived from a bucketed table are written one bucket per task, so no task sorts multiple buckets."""

from duebook.operators.parallel import run_in_parallel
from duebook.sources.buckets import BucketSpec
from tests.helpers import collect_sorted_tuples


def test_writes_one_bucket_per_task_and_preserves_session_config(spark, tmp_path):
    bucket_spec = BucketSpec("id", 3 * spark.sparkContext.defaultParallelism)
    ledger_df = bucket_spec.write(
        spark.range(100 * bucket_spec.count), f"{tmp_path}/ledger"
    )

    def write_derived_table(name):
        return bucket_spec.write(
            ledger_df.selectExpr("id", "spark_partition_id() AS task"),
            f"{tmp_path}/{name}",
        )

    for derived_df in run_in_parallel(
        lambda: write_derived_table("scores"), lambda: write_derived_table("segments")
    ):
        assert collect_sorted_tuples(derived_df, "id") == collect_sorted_tuples(
            ledger_df
        )
        assert len(set(collect_sorted_tuples(derived_df, "task"))) == bucket_spec.count
    assert (
        spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled") == "true"
    )
