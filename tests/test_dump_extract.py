"""Dump framing and extraction compared with a sequential reading."""

import datetime
import gzip
import os

import pyarrow.parquet as pq
import pytest

from shelfwise.operators import dump_records as D
from shelfwise.plans import dump_extract as jobs
from shelfwise.sources.dump_files import read_dump_lines
from tests.conftest import canon
from tests.dump_oracle import as_date, as_int, parse

WHICH = ["small_dir", "odd_dir", "large_dir"]


def _records(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "dump_lines.parquet")).to_pylist()
    return parse((r["source"], r["line_no"], r["line"]) for r in t)


def _rows(df):
    return canon([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("which", WHICH)
def test_frame_records(spark, request, which):
    d = request.getfixturevalue(which)
    expected = [(r["source"], r["line_no"], r["id"], r["n_lines"]) for r in _records(d)]
    assert _rows(jobs.frame_dump_records(spark, d)) == canon(expected)


@pytest.mark.parametrize("which", WHICH)
def test_attributes(spark, request, which):
    d = request.getfixturevalue(which)
    expected = [(r["source"], r["line_no"], k, v) for r in _records(d) for k, v in r["attrs"].items()]
    assert _rows(jobs.extract_attributes(spark, d)) == canon(expected)


@pytest.mark.parametrize("which", WHICH)
def test_similar(spark, request, which):
    d = request.getfixturevalue(which)
    expected = [(r["source"], r["line_no"], r["id"], i + 1, c) for r in _records(d)
                for i, c in enumerate(r["similar"] or [])]
    assert _rows(jobs.extract_similar(spark, d)) == canon(expected)


@pytest.mark.parametrize("which", WHICH)
def test_reviews(spark, request, which):
    d = request.getfixturevalue(which)
    expected = [(r["source"], v["line_no"], r["id"], v["review_date"], v["customer_id"],
                 v["rating"], v["votes"], v["helpful"]) for r in _records(d) for v in r["reviews"]]
    assert _rows(jobs.extract_reviews(spark, d)) == canon(expected)


@pytest.mark.parametrize("which", WHICH)
def test_paths_and_stats(spark, request, which):
    d = request.getfixturevalue(which)
    recs = _records(d)
    paths = [(r["source"], n, r["id"], p) for r in recs for n, p in r["paths"]]
    assert _rows(jobs.extract_category_paths(spark, d)) == canon(paths)
    stats = [(r["source"], r["line_no"], r["id"], r["attrs"].get("reviews")) for r in recs]
    assert _rows(jobs.extract_review_stats(spark, d)) == canon(stats)


def _line_reason(v):
    t = v["tokens"]
    if len(t) < 9:
        return "too_few_tokens"
    for i, name in ((4, "bad_rating"), (6, "bad_votes"), (8, "bad_helpful")):
        if as_int(t[i]) is None:
            return name
    if as_date(t[0]) is None:
        return "bad_date"
    return None


@pytest.mark.parametrize("which", WHICH)
def test_review_line_checks(spark, request, which):
    d = request.getfixturevalue(which)
    expected = [(r["source"], v["line_no"], r["id"], _line_reason(v))
                for r in _records(d) for v in r["reviews"] if _line_reason(v)]
    got = _rows(jobs.check_dump_review_lines(spark, d))
    assert got == canon(expected)
    assert which != "large_dir" or len(expected) > 0


@pytest.mark.parametrize("which", WHICH)
def test_review_stats_checks(spark, request, which):
    import re
    from decimal import ROUND_HALF_UP, Decimal
    pat = re.compile(D.STATS_PATTERN)
    d = request.getfixturevalue(which)
    expected = []
    for r in _records(d):
        m = pat.match(r["attrs"].get("reviews") or "")
        if not m:
            continue
        ratings = [v["rating"] for v in r["reviews"] if v["rating"] is not None]
        n = len(r["reviews"])
        avg = sum(ratings) / len(ratings) if ratings else None
        rounded = (float(Decimal(sum(ratings)) / Decimal(len(ratings)))
                   if ratings else None)
        if ratings:
            rounded = float((Decimal(sum(ratings)) / Decimal(len(ratings)))
                            .quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        stated = float(m[3])
        if int(m[2]) != n or (n > 0 and stated != rounded):
            expected.append((r["source"], r["line_no"], r["id"], int(m[1]), int(m[2]), stated, n, avg))
    assert _rows(jobs.check_dump_review_stats(spark, d)) == canon(expected)


def _write_files(lines_rows, root, crlf=False):
    files = {}
    for source, line_no, line in lines_rows:
        files.setdefault(source, []).append((line_no, bytes(line)))
    for source, lines in files.items():
        lines.sort()
        sep = b"\r\n" if crlf else b"\n"
        data = sep.join(b.rstrip(b"\r") for _, b in lines) + sep
        path = os.path.join(root, source)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        opener = gzip.open if source.endswith(".gz") else open
        with opener(path, "wb") as f:
            f.write(data)


@pytest.mark.parametrize("crlf", [False, True])
@pytest.mark.parametrize("gz", [False, True])
def test_files_frame_like_the_table(spark, odd_dir, tmp_path, crlf, gz):
    rows = pq.read_table(os.path.join(odd_dir, "dump_lines.parquet")).to_pylist()
    rows = [((r["source"] if gz else r["source"].removesuffix(".gz")), r["line_no"], r["line"])
            for r in rows]
    _write_files(rows, str(tmp_path), crlf)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_dump_lines(spark, str(tmp_path))
        got = _rows(D.frame_records(D.classify_lines(lines)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(r["source"], r["line_no"], r["id"], r["n_lines"]) for r in parse(rows)]
    assert got == canon(expected)


def test_nested_records_shape(spark, odd_dir):
    df = jobs.nested_dump_records(spark, odd_dir)
    assert df.columns == ["source", "line_no", "id", "asin", "title", "product_group", "salesrank",
                          "similar_items", "categories", "reviews", "review_stats", "extra"]
    recs = {(r["source"], r["line_no"]): r for r in _records(odd_dir)}
    got = df.collect()
    assert len(got) == len(recs)
    for row in got:
        r = recs[(row.source, row.line_no)]
        assert row.title == r["attrs"].get("title")
        assert row.similar_items == r["similar"]
        assert (row.categories or []) == [p for _, p in r["paths"]]
        assert [x.customer_id for x in (row.reviews or [])] == [v["customer_id"] for v in r["reviews"]]
        extra = {k: v for k, v in r["attrs"].items()
                 if k not in ("ASIN", "title", "group", "salesrank", "reviews")}
        assert (row.extra or {}) == extra
    assert datetime.date(2003, 2, 3) == as_date("2003-2-3")
