"""Finding stretches of words that repeat themselves, and collapsing them.

A run is a stretch in which words ``period`` apart are equal.  Seen as a diagonal of
the table that compares every word with every earlier one, it is a streak of matches.
Words are read in order.  The earlier occurrences of what starts at a word open its
diagonals, each followed until the words stop matching; a streak that was long enough
is a run at once.  Only diagonals that can still become runs are opened: a run of
period p matches over p words or more, so an earlier occurrence at that distance must
share at least ``p / 2`` words, and where a text repeats with a short period, longer
distances say nothing new.  A text of one word over and over thus costs little more
than prose.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import slices, text_of
from shelfwise.llm.hashing import mixed, powers, prefix_hashes, span_hashes, words_in

LEAST_LENGTH = 12
SHORTEST_MATCH = LEAST_LENGTH // 2
STEP = 256
MULTIPLIER = 0xD6E8FEB86659FD93

RUNS = "runs array<struct<start:long,length:long,period:long>>"


def _shared_starts(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, distances) at which a diagonal may hold a run.

    ``words`` are word hashes of several texts, ``ends`` for each word the end of its
    text.  Strings of 6, 12, 24, ... words stand for the distances from their own
    length up to twice that (the shortest ones for all below 12 words).  If a string
    occurred last within half its length, it repeats with that short period, and the
    diagonals of larger distances are found at other words of their runs.
    """
    sums = np.zeros(len(words) + 1, np.uint64)
    up = powers(MULTIPLIER, len(words))
    down = powers(pow(MULTIPLIER, -1, 1 << 64), len(words))
    np.cumsum(words * up[:len(words)], out=sums[1:])
    at, size = np.arange(len(words)), SHORTEST_MATCH
    while True:
        at = at[at + size <= ends[at]]
        strings = mixed((sums[at + size] - sums[at]) * down[at]) ^ mixed(ends[at].astype(np.uint64))
        order = np.lexsort((at, strings))
        at, strings = at[order], strings[order]
        same = np.flatnonzero(strings[1:] == strings[:-1]) + 1
        if not len(same):
            return
        near = at[same] - at[same - 1] <= size // 2
        if size == SHORTEST_MATCH:
            yield at[same[near]], at[same[near]] - at[same[near] - 1]
        later, back = same[~near], 1
        while len(later):
            distance = at[later] - at[later - back]
            within = distance < 2 * size
            fits = within & ((distance >= size) | (size == SHORTEST_MATCH))
            yield at[later[fits]], distance[fits]
            back += 1
            later = later[within & (later >= back)]
            later = later[strings[later] == strings[later - back]]
        repeated = np.zeros(len(at), bool)
        repeated[same] = repeated[same - 1] = True
        at, size = np.sort(at[repeated]), 2 * size


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    most, done, step = min(len(a), len(b)), 0, STEP
    while done < most:
        stop = min(done + step, most)
        differ = np.flatnonzero(a[done:stop] != b[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, step = stop, 2 * step
    return most


def _follow(words: np.ndarray, starts: list[int], distances: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of one text, from its opened diagonals in
    word order; each stretch appears once, with its smallest period."""
    reached: dict[int, int] = {}
    periods: dict[tuple[int, int], int] = {}
    for word, distance in zip(starts, distances):
        if word < reached.get(distance, 0):
            continue
        end = word + _matching(words[word:], words[word - distance:])
        first = word - distance - _matching(words[:word][::-1], words[:word - distance][::-1])
        reached[distance] = max(end, word + 1)
        if end - first >= max(LEAST_LENGTH, 2 * distance):
            stretch = (first, end - first)
            periods[stretch] = min(distance, periods.get(stretch, distance))
    return sorted((start, length, period) for (start, length), period in periods.items())


def runs_in(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text as (start, length, period), counted in words, by start and period.

    Words are runs of characters other than space and \\t to \\r, compared by 64-bit hashes.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, stops = words_in(data)
    words = span_hashes(prefix_hashes(data), starts, stops)
    cuts = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    ends = np.repeat(cuts, np.diff(cuts, prepend=0))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    opened = list(_shared_starts(words, ends))
    if not opened:
        return found
    at, distance = (np.concatenate(part) for part in zip(*opened))
    order = np.lexsort((distance, at))
    at, distance = at[order], distance[order]
    owner = np.searchsorted(cuts, at, "right")
    borders = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(at)]
    for a, b in itertools.pairwise(borders):
        if a < b:
            text = owner[a]
            begin = cuts[text - 1] if text else 0
            found[text] = _follow(words[begin:cuts[text]], (at[a:b] - begin).tolist(),
                                  distance[a:b].tolist())
    return found


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without what a run repeats after its first period."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = list(itertools.compress(words, kept.tolist()))
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its runs and its text without their repetitions.

    A run has the smallest period that its words repeat with, is at least 12 words and
    two periods long, and can't be extended.  Null and empty texts have no runs and
    give an empty text.  Repeated rows each give a row, null ids stay null, and other
    columns of ``docs`` are ignored.  A document is handled where it is read.
    """
    def collapse(batches):
        for batch in slices(batches, "text"):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            runs = runs_in(texts)
            rows = pa.array([[dict(zip(("start", "length", "period"), run)) for run in of]
                             for of in runs],
                            pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")])))
            left = pa.array(map(_collapsed, texts, runs), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], rows, left], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text")
                       ).mapInArrow(collapse, f"doc_id long, {RUNS}, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the text left.

    Among equally long runs the one with the smallest start, then period, is shown;
    ``exponent_milli`` is 1000 times its length over its period, rounded down.
    """
    def listed(run: Column) -> Column:
        return F.concat_ws(",", run["start"], run["length"], run["period"])

    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(listed(run), F.lit("\n"))), "")
    return (collapsed.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_longest.start",
                    (-F.col("_longest.shortness")).alias("length"), "_longest.period",
                    F.expr("-1000 * _longest.shortness div _longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
