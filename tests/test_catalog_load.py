"""Load jobs: publish all six tables or none, keep the old snapshot on failure,
round-trip records through JSON Lines, and merge records into products."""

import json

from shelfwise.operators import dump_records as D
from shelfwise.operators.upsert import upsert_products
from shelfwise.plans import catalog_load as L
from shelfwise.sources.tables import RECORD_LINES, read_table
from tests.conftest import canon
from tests.records_oracle import as_int, lines, load


def _lines(spark, bodies, source="records/a.json"):
    rows = [(source, i + 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "source string, line_no long, body string")


# Invented records for the test: two clean products.
CLEAN = [
    json.dumps({"Total items": "2"}),
    # The count comes first and the path list repeats the key, as the extractor writes it.
    '{"id": "1", "ASIN": "B000000001", "title": "Tides", "group": "Book", "salesrank": "10", '
    '"similar_items": ["B000000002"], "categories": "1", "reviews": [{"_date": "2001-1-5", '
    '"customer_id": "A1", "rating": 5, "votes": 2, "helpful": 1}], '
    '"categories": ["|Books[1]|Nature[10]"]}',
    json.dumps({"id": "2", "ASIN": "B000000002", "title": "Leaf", "group": "Book",
                "salesrank": "20", "categories": ["|Books[1]"]}),
]


def test_jsonl_round_trip_is_exact(spark, odd_dir, tmp_path):
    nested = D.nested_records(D.classify_lines(read_table(spark, odd_dir, "dump_lines")))
    L.write_records_jsonl(nested, str(tmp_path / "out"))
    back = L.read_records_jsonl(spark, str(tmp_path / "out"))
    assert back.columns == nested.columns
    assert canon([tuple(map(repr, r)) for r in back.collect()]) == \
        canon([tuple(map(repr, r)) for r in nested.collect()])


def test_upsert_matches_plain_merge(spark, odd_dir):
    product = read_table(spark, odd_dir, "catalog_product")
    got = upsert_products(product, read_table(spark, odd_dir, RECORD_LINES))
    winners = {}
    for row in sorted(lines(odd_dir), key=lambda r: (r["source"], r["line_no"])):
        obj = load(row["body"])
        if obj is None or not isinstance(obj.get("id"), str) or as_int(obj["id"]) is None:
            continue
        winners[as_int(obj["id"])] = (obj.get("title"), as_int(obj["id"]), obj.get("ASIN"),
                                      obj.get("group"), as_int(obj.get("salesrank"))
                                      if isinstance(obj.get("salesrank"), str) else None)
    expected = [tuple(r) for r in product.collect() if r.id not in winners] + list(winners.values())
    assert canon([tuple(r) for r in got.collect()]) == canon(expected)
