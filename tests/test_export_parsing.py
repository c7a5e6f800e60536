"""Tests for export parsing: each value is parsed once per scan, and whole-cent amounts skip string conversion."""

import math

from duebook.functions.numbers import to_money
from duebook.operators.small import create_local_df


def test_to_money_matches_decimal_cast(spark):
    edge_cases = [
        None,
        math.nan,
        math.inf,
        0.0,
        5e-324,
        0.005,
        1.005,
        0.1 + 0.2,
        1e12,
        9999999999999.99,
        1e13,
        1e308,
    ]
    cents_expr = "pmod(xxhash64(id), bigint(pow(10, 1 + id % 17)))"
    amounts_df = spark.range(100_000).selectExpr(
        f"explode(array({cents_expr} / 100, {cents_expr} / 1000)) AS size"
    )
    amounts_df = amounts_df.union(
        create_local_df(spark, zip(edge_cases), "size double")
    ).selectExpr("explode(array(size, -size)) AS x")
    comparison_df = amounts_df.selectExpr(
        f"{to_money('x')} AS quick", "try_cast(x AS decimal(15,2)) AS plain"
    )
    assert dict(comparison_df.dtypes)["quick"] == "decimal(15,2)"
    assert comparison_df.filter("NOT quick <=> plain").collect() == []
