"""Compare approximate, sketch-based dashboard metrics with exact counts."""

from duebook.reporting import queries
from tests.helpers import get_data_dir, run_sql_definition_as_pandas


def test_finds_frequent_terms_within_error_bounds(spark):
    data_dir = get_data_dir("sf0.1")
    terms_pdf = run_sql_definition_as_pandas(data_dir, "headline_terms")
    terms_pdf["month"] = terms_pdf.dt_publicacao.map(
        lambda ts: ts.date().replace(day=1)
    )
    exact_counts = terms_pdf.groupby(["month", "term"]).size()
    monthly_totals = terms_pdf.groupby("month").size()
    estimates = queries.dash_trend_terms_approx(spark, data_dir).collect()
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * monthly_totals[key[0]]
    } <= {row[:2] for row in estimates}
    for month, term, approx_count, total in estimates:
        assert total == monthly_totals[month]
        assert exact_counts[month, term] >= 0.008 * total
        assert abs(approx_count - exact_counts[month, term]) <= 0.002 * total
