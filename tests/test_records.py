"""JSON Lines parsing, quarantine and the six table builders."""

import re

import pytest
from shelfwise.sources.jsonl_files import read_record_files
from tests.conftest import canon
from tests.records_oracle import  load

WHICH = ["small_dir", "odd_dir", "large_dir"]


def _rows(df):
    return canon([tuple(r) for r in df.collect()])


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v


def test_files_of_one_name_stay_apart(spark, tmp_path):
    for folder, count in (("a", 2), ("b", 3)):
        (tmp_path / "in put" / folder).mkdir(parents=True)
        (tmp_path / "in put" / folder / "x.json").write_text('{"id": "1"}\n' * count)
    for path in (f"{tmp_path}/in put", f"{tmp_path}/in put/*"):
        rows = read_record_files(spark, path).groupBy("source").count().collect()
        assert sorted(r["count"] for r in rows) == [2, 3]
