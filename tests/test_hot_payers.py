"""Tests for data skew: a payer with a large share of the receivables must be distributed across multiple tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from duebook.ledger import receivables
from duebook.operators.joins import salted_join
from duebook.plans.book import RawBook
from tests.helpers import create_raw_df, settings, collect_sorted_tuples

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_ledger_validation_distributes_skewed_payer_across_partitions(spark, tmp_path):
    inputs = {
        "companies": spark.range(1000).selectExpr("string(id) AS id_cnpj"),
        "receivables": spark.range(300_000).selectExpr(
            "string(id) AS id_boleto",
            "string(if(id % 3 = 0, id % 1000, 0)) AS id_pagador",
        ),
    }
    for name, df in inputs.items():
        raw_df = create_raw_df(spark, name, []).unionByName(
            df, allowMissingColumns=True
        )
        raw_df.write.parquet(f"{tmp_path}/{name}.parquet")
    with settings(spark, SHUFFLE_JOIN_CONF):
        validated_df = RawBook(spark, str(tmp_path)).checked_receivables
        partition_sizes = [
            size
            for _, size in validated_df.groupBy(spark_partition_id())
            .agg(count("payer_known"))
            .collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 60_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(300).selectExpr(
        "nullif(id % 6, 5) AS key", "nullif(id % 50, 7) AS item"
    )
    lookup_df = spark.range(6).selectExpr("nullif(id % 4, 3) AS key", "id AS value")
    hot_key_hashes = [
        key_hash
        for (key_hash,) in facts_df.filter("key IS NULL OR key % 2 = 0")
        .select(F.hash("key"))
        .distinct()
        .collect()
    ]
    assert collect_sorted_tuples(
        salted_join(facts_df, lookup_df, "key", hot_key_hashes, "item", how)
    ) == collect_sorted_tuples(facts_df.join(lookup_df, "key", how))
