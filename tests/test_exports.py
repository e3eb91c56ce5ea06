"""Product documents against a plain version of the same rules."""

import json
from collections import defaultdict

import pytest

from shelfwise.operators.category import category_lineage
from shelfwise.plans.exports import product_documents
from shelfwise.sources.tables import load_catalog


def nulls_last(row):
    return [(v is None, "" if v is None else v.encode() if isinstance(v, str) else v) for v in row]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_documents_match_a_plain_version(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    given = load_catalog(spark, tables)
    products, codes, reviews = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in given.product.collect():
        if r.id is not None:
            products[r.id].append((r.asin, r.title, r.product_group, r.salesrank))
        codes[r.asin].add(r.id)
    paths = {r.id: r.path for r in category_lineage(given.category).collect() if r.path is not None}
    categories, similar = defaultdict(set), defaultdict(set)
    for r in given.product_category.collect():
        categories[r.product_id] |= {paths[r.category_id]} if r.category_id in paths else set()
    for r in given.similar.collect():
        if r.similar_asin is not None:
            similar[r.product_id] |= codes.get(r.similar_asin, set()) - {r.product_id, None}
    for r in given.review.collect():
        reviews[r.product_id].append(r)
    expected = {}
    for product_id, rows in products.items():
        asin, title, group, rank = min(rows, key=nulls_last)
        ratings = [r.rating for r in reviews[product_id] if r.rating is not None]
        days = [r.review_date for r in reviews[product_id] if r.review_date is not None]
        expected[product_id] = (
            product_id, title, asin, group, rank, sorted(categories[product_id], key=str.encode),
            sorted(similar[product_id]), len(reviews[product_id]),
            pytest.approx(sum(ratings) / len(ratings)) if ratings else None, max(days, default=None))
    got = product_documents(spark, tables, str(tmp_path)).collect()
    assert len(got) == len(expected)
    assert all(tuple(r) == expected[r.id] for r in got)
    lines = [line for f in tmp_path.glob("*/*.json") for line in f.read_text().splitlines()]
    assert sorted(json.loads(line)["id"] for line in lines) == sorted(expected)
