"""Test that the payer join avoids sorting the ledger when the companies table is too large to broadcast."""

import pytest

from duebook.operators import joins
from tests.helpers import get_physical_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

QUERIES = [
    "portfolio_roll_rates",
    "dash_monthly_lateness",
    "market_mood",
    "payer_limits_approx",
    "dash_distinct_payers_approx",
    "dash_payee_concentration",
]


@pytest.mark.parametrize(
    ("broadcasts", "hashed"), [(1, False), (2, True), (8, True), (9, False)]
)
def test_uses_shuffle_hash_join_only_when_lookup_partitions_are_small(
    spark, broadcasts, hashed
):
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "8"}):
        lookup_df = joins.shuffle_hash_if_large(
            spark.range(10), broadcasts * joins.MAX_BROADCAST_ROWS
        )
        assert (
            "ShuffledHashJoin"
            in get_physical_plan(joins.lookup_join(spark.range(20), lookup_df, ["id"]))
        ) == hashed
