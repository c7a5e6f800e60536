"""End-to-end tests from landing files to stored tables and published views. Inputs are synthetic, some intentionally malformed."""

import json
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest

from duebook import tables
from duebook.cli import main
from duebook.defaults import EXPORT_DATE
from duebook.reporting import queries
from duebook.reporting.jobs import publish_dashboard_tables, published_totals
from duebook.sources.publication import staged_publish
from duebook.sql_definitions import read_definitions, standalone_sql
from tests.helpers import assert_same_rows, run_sql, collect_sorted_tuples

DELIVERED_AT = datetime(2026, 1, 5, 9, 30)
RSS_ITEM_TEMPLATE = "<item><title>{}</title><source>Gazeta</source><link>https://feed.example/1</link></item>"

# Expected receivables after a refresh, in the export schema.
REFRESHED_RECEIVABLES_SQL = """
    SELECT id_boleto, id_pagador, id_beneficiario, vl_nominal::DOUBLE AS vlr_nominal, COLUMNS('^dt_')::VARCHAR
    FROM (
        SELECT * FROM merge_receivable_updates
        UNION ALL BY NAME
        SELECT id_boleto, id_pagador, id_beneficiario, vl_nominal, dt_emissao, dt_vencimento, dt_pagamento
        FROM checked_receivables
        WHERE origin = 'inbox' AND failed_rules = ''
            AND id_boleto NOT IN (SELECT id_boleto FROM merge_receivable_updates)
        QUALIFY row_number() OVER (PARTITION BY id_boleto ORDER BY file_id DESC, record_no DESC) = 1
    )
"""


def make_rss_feed(*titles: str) -> str:
    return f"<rss><channel>{''.join(map(RSS_ITEM_TEMPLATE.format, titles))}</channel></rss>"


def make_search_hits_json(*titles: str) -> str:
    return json.dumps(
        [{"title": title, "source": "Gazeta", "date": "2026-01-02"} for title in titles]
    )


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> str:
    for name, body in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(body, encoding="utf-8")
    return str(landing_dir)


def run_reference_sql(
    data_dir: str, sql: str, as_of: date = EXPORT_DATE
) -> tuple[list[str], list[tuple]]:
    full_sql = standalone_sql("under_test", {**read_definitions(), "under_test": sql})
    return run_sql(
        data_dir, full_sql.replace(EXPORT_DATE.isoformat(), as_of.isoformat())
    )


def read_parquet_with_duckdb(table_dir: Path) -> list[tuple]:
    return duckdb.sql(
        f"SELECT * FROM read_parquet('{table_dir}/**/*.parquet', hive_partitioning = false)"
    ).fetchall()


def test_external_reader_sees_only_latest_published_data(spark, warehouse, tmp_path):
    def overwrite_report(*due_dates: str) -> list[tuple]:
        due_dates_df = spark.range(len(due_dates)).selectExpr(
            f"date(array{(*due_dates, '', '')}[id]) AS dt_vencimento"
        )
        report_table = warehouse.table(tables.REPORT)
        return collect_sorted_tuples(
            report_table.replace(
                report_table.read()
                .limit(0)
                .unionByName(due_dates_df, allowMissingColumns=True)
            )
        )

    target_dir = tmp_path / "views"
    warehouse.table(tables.NEWS).empty_draft().publish()
    for due_dates in (
        ["2025-01-31", "2025-02-01", "2025-02-01"],
        [],
        ["2025-02-28", "2025-03-01"],
    ):
        stored_rows = overwrite_report(*due_dates)
        main(["publish", "--warehouse", warehouse.root, "--target", str(target_dir)])
        assert_same_rows(read_parquet_with_duckdb(target_dir / "report"), stored_rows)
    partitions = {partition_dir.name for partition_dir in target_dir.glob("report/*/")}
    assert partitions == {"due_month=2025-02-01", "due_month=2025-03-01"}

    with pytest.raises(ZeroDivisionError), staged_publish(
        spark, str(target_dir), "report"
    ) as staging_dir:
        spark.range(3).write.parquet(f"{staging_dir}/report")
        raise ZeroDivisionError
    assert collect_sorted_tuples(
        published_totals(spark, str(target_dir)), "row_count"
    ) == [(1,), (1,)]


def test_publish_does_not_overwrite_unmanaged_directory(spark, warehouse, tmp_path):
    for spec in (tables.REPORT, tables.NEWS):
        warehouse.table(spec).empty_draft().publish()
    with pytest.raises(FileExistsError, match="did not publish"):
        publish_dashboard_tables(
            warehouse,
            write_landing_files(tmp_path / "views", {"report/notes.txt": "mine"}),
        )
    assert [path.name for path in (tmp_path / "views").rglob("*")] == [
        "report",
        "notes.txt",
    ]
