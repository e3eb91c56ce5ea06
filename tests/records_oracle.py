"""A plain reading of JSON Lines product records, used as the expected answer."""

from __future__ import annotations

import datetime
import json
import os
import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DATE_RE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")


def lines(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "record_lines.parquet")).to_pylist()


def load(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def as_int(v, bits=64):
    if v is None or not INT_RE.match(v):
        return None
    n = int(v)
    return n if -2**(bits - 1) <= n < 2**(bits - 1) else None


def as_date(v):
    m = DATE_RE.match(v or "")
    if not m:
        return None
    try:
        return datetime.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def records(tables_dir):
    out = []
    for row in lines(tables_dir):
        obj = load(row["body"])
        if obj is None or ("id" not in obj and "ASIN" not in obj):
            continue
        lists = {k: (obj.get(k) if isinstance(obj.get(k), list) else None)
                 for k in ("similar_items", "categories", "reviews")}
        out.append({"source": row["source"], "line_no": row["line_no"],
                    "id": as_text(obj.get("id")), "asin": as_text(obj.get("ASIN")),
                    "title": as_text(obj.get("title")), "group": as_text(obj.get("group")),
                    "salesrank": as_text(obj.get("salesrank")), **lists,
                    "review_stats": as_text(obj.get("review_stats"))})
    return out
