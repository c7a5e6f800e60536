"""Evaluation of the risk and segmentation models on a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.sql import columns
from duebook.operators.lineage import materialize_to_parquet
from duebook.operators.parallel import run_in_parallel
from duebook.operators.small import create_local_df
from duebook.plans.book import StoredBook
from duebook.risk.evaluation import CLASS_NAMES, format_report, holdout_report
from duebook.risk.features import VIEW_COLUMNS
from duebook.risk.forest import ForestSettings
from duebook.segments.model import ZSCORES, SegmentModel
from duebook.segments.segmentation import project_payers_pca
from duebook.sources.files import Folder
from duebook.sources.publication import staged_publish
from duebook.sources.warehouse import Warehouse

_SUMMARY_SCHEMA = (
    "receivables bigint, test_rows bigint, true_negative bigint, false_positive bigint, false_negative bigint, "
    "true_positive bigint, accuracy double, macro_f1 double, payers bigint, clusters int, inertia double, "
    "c1_variance double, c2_variance double"
)


def benchmark_models(
    warehouse: Warehouse, output_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train and evaluate a random forest and a segmentation model, publish the results, and return a summary row.

    Writes ``classification/report.txt`` and the Parquet tables ``confusion`` and ``segment_map`` to
    ``output_dir``, overwriting those of any previous run. The warehouse and its saved models are not
    modified. If there are no receivables, nothing is written and the result is empty.
    """
    spark = warehouse.spark
    book = StoredBook(warehouse)
    receivable_count = book.receivables.count()
    if not receivable_count:
        return create_local_df(spark, [], _SUMMARY_SCHEMA)

    with staged_publish(
        spark, output_dir, "classification", "confusion", "segment_map"
    ) as staging_dir:

        def benchmark_forest() -> None:
            report_df = holdout_report(
                book.features.selectExpr(*VIEW_COLUMNS), settings
            )
            Folder(spark, staging_dir).create_text(
                "classification/report.txt", format_report(report_df.collect())
            )
            report_df.write.parquet(f"{staging_dir}/confusion")

        def benchmark_segmentation() -> None:
            profiles_df = materialize_to_parquet(book.profiles)
            project_payers_pca(
                profiles_df, SegmentModel.fit(profiles_df)
            ).write.parquet(f"{staging_dir}/segment_map")

        run_in_parallel(benchmark_forest, benchmark_segmentation)
    return create_local_df(
        spark,
        [
            (
                receivable_count,
                *_read_forest_metrics(spark, output_dir),
                *_read_segment_map_metrics(spark, output_dir),
            )
        ],
        _SUMMARY_SCHEMA,
    )


def _read_forest_metrics(spark: SparkSession, output_dir: str) -> tuple:
    report_rows = {
        row.line: row for row in spark.read.parquet(f"{output_dir}/confusion").collect()
    }
    counts = [
        report_rows[name][pred_col]
        for name in CLASS_NAMES
        for pred_col in ("predicted_0", "predicted_1")
    ]
    return (
        sum(counts),
        *counts,
        report_rows["macro avg"].accuracy,
        report_rows["macro avg"].f1_score,
    )


def _read_segment_map_metrics(spark: SparkSession, output_dir: str) -> tuple:
    points_df = spark.read.parquet(f"{output_dir}/segment_map")
    variance_expr = " + ".join(f"var_pop({name})" for name in ZSCORES)
    clusters_df = points_df.groupBy("nr_cluster").agg(
        *columns(payers="count(*)", inertia=f"count(*) * ({variance_expr})")
    )
    totals = clusters_df.selectExpr("sum(payers)", "count(*)", "sum(inertia)").first()
    return *totals, *points_df.selectExpr("var_pop(c1)", "var_pop(c2)").first()
