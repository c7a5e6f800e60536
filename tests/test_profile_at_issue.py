"""Payer history under skew: hot keys must not change the results or be processed in a single task."""

import pytest
from pyspark.sql.functions import count, spark_partition_id
from duebook.segments import profiles
from duebook.segments.queries import payer_profile_at_issue
from tests.helpers import settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_skewed_payer_and_date_stay_distributed_across_partitions(spark):
    receivables_df = spark.range(300_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, id % 1000, 0)) AS id_pagador",
        "cast(10 AS decimal(15,2)) AS vl_nominal",
        "DATE'2024-03-01' AS dt_emissao",
        "DATE'2024-04-01' AS dt_pagamento",
        "0 AS nr_dias_atraso",
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        profiles_df = profiles.with_profile_at_issue(receivables_df)
        partition_sizes = [
            size
            for _, size in profiles_df.groupBy(spark_partition_id())
            .agg(count("prior_count"))
            .collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 60_000
