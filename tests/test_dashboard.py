"""The dashboard job hands back each of the seven reports whole."""

import json

from shelfwise.operators import dashboard as D
from shelfwise.plans import dashboard as jobs
from shelfwise.plans import reports as report_jobs
from tests.conftest import canon


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_stacked_rows_equal_each_report(spark, odd_dir):
    reports = jobs.dashboard(spark, odd_dir)
    stacked = jobs.dashboard_reports(spark, odd_dir)
    assert stacked.columns == ["report", "row_no", "row_json"]
    rows = stacked.collect()
    assert sorted({r.report for r in rows}) == sorted(D.REPORT_NAMES)
    for name in D.REPORT_NAMES:
        mine = [r for r in rows if r.report == name]
        assert sorted(r.row_no for r in mine) == list(range(1, len(mine) + 1))
        expected = reports[name]
        got = [tuple(json.loads(r.row_json)[c] for c in expected.columns) for r in mine]
        want = [tuple(str(v) if hasattr(v, "isoformat") else v for v in row)
                for row in expected.collect()]
        assert canon(got) == canon(want)


def test_reports_match_the_single_report_jobs(spark, small_dir):
    reports = jobs.dashboard(spark, small_dir)
    assert canon(reports["top_reviewers_by_group"].collect()) == canon(
        report_jobs.top_reviewers_by_group(spark, small_dir).collect())
    assert canon(reports["review_highlights"].collect()) == canon(
        report_jobs.review_highlights(spark, small_dir).collect())


def test_rankings_start_with_their_best_entry(spark, small_dir):
    rows = jobs.dashboard_reports(spark, small_dir).where(
        "report = 'top_titles_by_helpfulness'").orderBy("row_no").collect()
    means = [json.loads(r.row_json)["avg_helpful"] for r in rows]
    assert means == sorted(means, reverse=True) and means[0] > means[-1]
