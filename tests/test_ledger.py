import random
from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from duebook import tables
from duebook.defaults import EXPORT_DATE
from duebook.ledger.companies import accepted_companies, validate_companies
from duebook.ledger.redate import redate, redate_export
from duebook.operators.validation import DataQualityError
from duebook.sources.exports import read_export, write_export
from duebook.sources.raw import SCHEMAS
from tests.helpers import create_raw_df, collect_sorted_tuples
from tests.samples import INF, make_company, make_receivable, update


@pytest.fixture
def companies(spark, warehouse):
    accepted_df = accepted_companies(
        validate_companies(
            create_raw_df(
                spark, "companies", [make_company("payer"), make_company("other")]
            )
        )
    )
    return warehouse.table(tables.COMPANIES).replace(accepted_df)


def test_export_round_trip(spark, tmp_path):
    rows = [
        make_receivable(' a "b",\\ ', tipo_baixa="x;\ny", vlr_baixa=-INF),
        make_receivable("#1", vlr_nominal=1e-7),
        {},
    ]
    raw_df = create_raw_df(spark, "receivables", rows)
    assert write_export(raw_df, str(tmp_path / "out"))
    reloaded_df = read_export(
        spark, str(tmp_path / "out"), SCHEMAS["receivables"], multiline=True
    )
    assert collect_sorted_tuples(reloaded_df) == collect_sorted_tuples(
        raw_df, "*", "NULL"
    )
    redate_export(
        spark,
        str(tmp_path / "out"),
        str(tmp_path / "copy"),
        EXPORT_DATE,
        multiline=True,
    )
    redated_df = read_export(
        spark, str(tmp_path / "copy"), "tipo_baixa string", multiline=True
    )
    assert collect_sorted_tuples(redated_df) == collect_sorted_tuples(
        raw_df, "tipo_baixa"
    )
    assert not write_export(
        raw_df.filter("tipo_baixa IS NULL"), str(tmp_path / "plain")
    )


def test_read_export_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        '\N{BYTE ORDER MARK}b;extra;a\r\n1.5;x;"p;q"\r\noops;y;r\r\n', encoding="utf-8"
    )
    for multiline in (True, False):
        export_df = read_export(
            spark, str(path), "a string, b double", multiline=multiline
        )
        assert collect_sorted_tuples(export_df) == [
            ("p;q", 1.5, None),
            ("r", None, '{"b":"oops"}'),
        ]
    with pytest.raises(DataQualityError, match="lacks the columns c"):
        read_export(spark, str(path), "a string, c string")
    with pytest.raises(AnalysisException):
        read_export(spark, str(tmp_path / "absent.csv"), "a string")
    (tmp_path / "indexed.csv").write_text(",a,a\n0,first,second\n")
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path / "indexed.csv"), "a string")
    ) == [("first",)]


def test_read_export_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_export(spark, str(tmp_path), "a string, b string").collect()


def test_redate_is_uniform_and_independent_of_row_order(spark):
    raw_df = create_raw_df(
        spark, "receivables", [make_receivable(str(n)) for n in range(10000)]
    )
    due_offsets = collect_sorted_tuples(
        redate(raw_df, EXPORT_DATE),
        "id_boleto",
        "datediff(dt_vencimento, '2024-01-01')",
    )
    assert due_offsets == collect_sorted_tuples(
        redate(raw_df.repartition(5), EXPORT_DATE),
        "id_boleto",
        "datediff(dt_vencimento, '2024-01-01')",
    )
    assert {day for _, day in due_offsets} == set(range(730))
    assert all(
        900 < count < 1100
        for count in Counter(day // 73 for _, day in due_offsets).values()
    )
