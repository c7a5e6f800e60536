"""Export the report, headlines and dashboard metrics of a scored warehouse for downstream tools."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook import tables
from duebook.functions.numbers import money_sum
from duebook.functions.sql import columns
from duebook.news.jobs import headlines
from duebook.operators.lineage import COMPACT_CODEC
from duebook.operators.parallel import run_in_parallel
from duebook.plans.book import Book
from duebook.reporting import portfolio, trends
from duebook.sources.publication import staged_publish
from duebook.sources.warehouse import Warehouse


def export_dashboards(book: Book, stop_words: Sequence[str], target: str) -> list[str]:
    """Write one Parquet table per dashboard panel into the new folder ``target``, and return their names."""
    scored = book.pin("timeline").pin("scored").scored
    panels = {
        "default_by_state": portfolio.default_by_state(scored),
        "risk_bands": portfolio.risk_bands(scored),
        "monthly_lateness": portfolio.monthly_lateness(scored),
        "key_figures": portfolio.key_figures(scored),
        "drilldown": portfolio.drilldown(scored),
        "ageing": portfolio.ageing(scored),
        "payee_concentration": portfolio.payee_concentration(scored),
        "opportunities": portfolio.opportunities(scored),
        "sector_ranking": trends.sector_ranking(book.news),
        "trend_terms": trends.trend_terms(book.news, stop_words),
        "payer_risk": portfolio.payer_risk(scored),
        "payer_alerts": portfolio.payer_alerts(scored, book.timeline),
    }
    run_in_parallel(
        *(partial(df.write.parquet, f"{target}/{name}") for name, df in panels.items())
    )
    return list(panels)


def publish_dashboard_tables(warehouse: Warehouse, target: str) -> None:
    """Overwrite ``target/report`` and ``target/headlines`` with the stored report and headlines.

    Both are plain Parquet, readable without this library. The report is partitioned by ``due_month``.
    """
    warehouse.require(tables.REPORT, tables.NEWS)
    report = (
        warehouse.table(tables.REPORT)
        .read()
        .selectExpr("*", "trunc(dt_vencimento, 'month') AS due_month")
    )
    # A partitioned write of an empty DataFrame leaves no file to infer the schema from.
    partition_by = [] if report.isEmpty() else ["due_month"]
    rebalanced = report.hint("rebalance", "due_month")
    with staged_publish(warehouse.spark, target, "report", "headlines") as staging:
        run_in_parallel(
            lambda: rebalanced.write.parquet(
                f"{staging}/report", partitionBy=partition_by, compression=COMPACT_CODEC
            ),
            lambda: headlines(warehouse).write.parquet(f"{staging}/headlines"),
        )


def published_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return row counts and totals per view and month for the data in ``target``, for dashboard reconciliation."""
    report = spark.read.parquet(f"{target}/report").select(
        *columns(
            view_name="'report'", day="dt_vencimento", sentiment="vl_sentimento_setor"
        ),
        *("vl_nominal", "vl_score_risco", "st_pagamento"),
    )
    news = spark.read.parquet(f"{target}/headlines").select(
        *columns(
            view_name="'headlines'",
            day="date(dt_publicacao)",
            sentiment="vl_sentimento",
        )
    )
    totals = columns(
        row_count="count(*)",
        sentiment_sum="sum(cast(sentiment AS decimal(15,4)))",
        volume=money_sum("vl_nominal"),
        score_sum="sum(cast(vl_score_risco AS decimal(15,4)))",
        defaulted="sum(int(st_pagamento = 'Inadimplente'))",
    )
    combined = report.unionByName(news, allowMissingColumns=True)
    return combined.groupBy(
        "view_name", *columns(month_start="trunc(day, 'month')")
    ).agg(*totals)
