"""A plain sequential reading of dump lines, used as the expected answer.

It walks each file line by line exactly as the record rules describe and
shares no code with the Spark implementation.
"""

from __future__ import annotations

import datetime
import re
from collections import defaultdict

WS = b" \t\n\r\x0b\x0c"
INT_RE = re.compile(r"^[+-]?[0-9]+$")
DATE_RE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")


def text(b: bytes) -> str:
    return b.decode("utf-8", errors="ignore")


def as_int(tok):
    if tok is None or not INT_RE.match(tok):
        return None
    v = int(tok)
    return v if -2**31 <= v < 2**31 else None


def as_date(tok):
    m = DATE_RE.match(tok or "")
    if not m:
        return None
    try:
        return datetime.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def parse(rows):
    """rows: iterable of (source, line_no, bytes). Returns a list of record dicts."""
    by_source = defaultdict(list)
    for source, line_no, line in rows:
        by_source[source].append((line_no, bytes(line)))
    records = []
    for source, lines in by_source.items():
        lines.sort()
        rec = None
        for line_no, raw in lines:
            s = raw.strip(WS)
            if s.startswith(b"Id:"):
                rec = {"source": source, "line_no": line_no,
                       "id": text(s[s.find(b":") + 1:]).strip(" \t\n\r\x0b\x0c"),
                       "n_lines": 0, "attrs": {}, "attr_lines": {}, "similar": None,
                       "paths": [], "reviews": []}
                records.append(rec)
            if rec is None:
                continue
            rec["n_lines"] += 1
            if s.startswith(b"Id:"):
                continue
            toks = [text(t) for t in s.split()]
            if s.startswith(b"similar"):
                rec["similar"] = toks[2:]
            elif len(toks) >= 2 and toks[1] == "cutomer:" and ":" not in toks[0]:
                def get(i, toks=toks):
                    return toks[i] if i < len(toks) else None
                rec["reviews"].append({
                    "line_no": line_no, "tokens": toks, "review_date": get(0),
                    "customer_id": get(2), "rating": as_int(get(4)),
                    "votes": as_int(get(6)), "helpful": as_int(get(8))})
            elif s.startswith(b"|"):
                rec["paths"].append((line_no, text(s)))
            elif b":" in s:
                k = text(s[:s.find(b":")])
                v = text(s[s.find(b":") + 1:].strip(WS))
                rec["attrs"][k] = v
    return records
