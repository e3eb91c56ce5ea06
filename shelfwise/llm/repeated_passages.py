"""Removing every passage of PASSAGE bytes or more that also stands elsewhere.

Suffixes that share PASSAGE bytes stand next to each other in suffix order.  One order
of all suffixes would shuffle a corpus many times over, so it is built in parts that no
match crosses.  Every window of PASSAGE bytes names an anchor: the span of GRAM bytes in
it with the least hash.  Equal windows name equal anchors at the same place, and
neighbouring windows mostly share one, so about one position in 150 is enough to bring
equal windows together.  An anchor's stretch, all bytes of the windows that name it, is
compared by its polynomial hash first: copies end there.  What remains are stretches
that agree at the anchor but not throughout, where a passage begins or ends.  The
suffixes that start in them are merge-sorted: a binary search over prefix hashes finds
how far two suffixes agree, and the next byte orders them.  Neighbours that agree for
PASSAGE bytes are verified byte by byte and give the exact borders.

Passages can also be measured in words.  A text is then searched a second time as a
string of codes, one for each short run of words, so that a passage of the wanted number
of words is PASSAGE bytes of codes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import documents, keyed, slices, stored, stored_result
from shelfwise.llm.hashing import INVERSE, mixed, powers, prefix_hashes, span_hashes, words_in

PASSAGE, GRAM = 400, 100
CODE_BYTES = 8
CODES = PASSAGE // CODE_BYTES
PLACE_BITS = np.uint64(28)
# Anchors with more different stretches than this are compared by all tasks together.
STRETCHES_PER_TASK = 10_000
_JOIN = np.uint64(0x2545F4914F6CDD1D)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from two running minimums."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, first window, last window, bytes from the first window to the anchor,
    anchor hash, stretch hash) of every anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < PASSAGE:
        return tuple(np.empty(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(prefix, at, at + GRAM)
    places = at.astype(np.uint64)
    least = sliding_least(grams >> PLACE_BITS << PLACE_BITS | places, PASSAGE - GRAM + 1)
    named = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    text = np.searchsorted(ends, np.arange(len(named)), side="right")
    inside = np.flatnonzero(np.arange(len(named)) + PASSAGE <= ends[text])
    text, named = text[inside], named[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (named[1:] != named[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1 if len(first) else first
    starts, stops = inside[first], inside[last]
    begin = (ends - [len(t) for t in texts])[text[first]]
    return (text[first], starts - begin, stops - begin, named[first] - starts, grams[named[first]],
            span_hashes(prefix, starts, stops + PASSAGE))


def word_codes(texts: list[bytes], run: int) -> list[bytes]:
    """Every text as codes of CODE_BYTES bytes, one for each ``run`` neighbouring words."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, ends = words_in(data)
    words = span_hashes(prefix_hashes(data), starts, ends)
    count = max(0, len(words) - run + 1)
    codes = np.zeros(count, np.uint64)
    for k in range(run):
        codes = codes * _JOIN + words[k:k + count]
    codes = mixed(codes)
    upto = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])).tolist()
    return [codes[a:max(a, b - run + 1)].tobytes() for a, b in zip([0, *upto], upto)]


def word_places(text: bytes, spans, run: int) -> list[tuple[int, int]]:
    """Where the words of spans of codes stand in their text, in bytes."""
    if not spans:
        return []
    starts, ends = words_in(np.frombuffer(text, np.uint8))
    return [(int(starts[-(-s["start"] // CODE_BYTES)]), int(ends[s["stop"] // CODE_BYTES + run - 2]))
            for s in spans]


def coded(docs: DataFrame, run: int) -> DataFrame:
    """(row_key, text) with the words' codes as text."""
    def encode(batches):
        for batch in slices(batches, "text"):
            codes = word_codes(batch["text"].cast(pa.binary()).to_pylist(), run)
            yield pa.RecordBatch.from_arrays([batch["row_key"], pa.array(codes, pa.binary())],
                                             ["row_key", "text"])

    return keyed(docs).select("row_key", "text").mapInArrow(encode, "row_key long, text binary")


def all_anchors(texts: DataFrame) -> DataFrame:
    """Stored (row_key, first, last, lead, anchor, stretch) of all texts' anchors."""
    def find(batches):
        for batch in slices(batches, "text"):
            text, first, last, lead, anchor, stretch = anchors(
                batch["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch["row_key"].to_numpy()[text]), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(lead.astype(np.int16)),
                 pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64))],
                ["row_key", "first", "last", "lead", "anchor", "stretch"])

    return stored(texts.mapInArrow(
        find, "row_key long, first int, last int, lead short, anchor long, stretch long"), "anchors")


def stretch_windows(first: np.ndarray, stretches: list[bytes]):
    """(stretch, start in its text, joined bytes, place in them) of all windows."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    counts = np.array([len(s) for s in stretches]) - PASSAGE + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = nth + (np.arange(len(counts)) * (PASSAGE - 1))[owner] + (
        np.cumsum(counts) - counts)[owner]
    return owner, first[owner] + nth, data, place


def common_lengths(prefix: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For how many bytes, PASSAGE at most, the suffixes at two places agree.

    Equal hashes mean equal bytes up to a collision; a binary search needs 9 of them.
    """
    shift_left, shift_right = (powers(INVERSE, len(prefix))[at] for at in (left, right))
    before_left, before_right = prefix[left], prefix[right]

    def agree(length):
        return ((prefix[left + length] - before_left) * shift_left
                == (prefix[right + length] - before_right) * shift_right)

    length = np.zeros(len(left), np.int64)
    for step in (1 << k for k in reversed(range(PASSAGE.bit_length()))):
        longer = np.minimum(length + step, PASSAGE)
        length = np.where(agree(longer), longer, length)
    return length


def suffix_order(data: np.ndarray, place: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Positions in ``place`` ordered by group, then by the PASSAGE bytes from there on.

    A mergesort of all groups at once: every suffix finds its rank in the run that its
    own run is merged with by binary search, equal ones of the left run first.
    """
    prefix = prefix_hashes(data)
    order = np.argsort(group, kind="stable")
    head = np.flatnonzero(np.diff(group[order], prepend=-1))
    sizes = np.diff(head, append=len(order))
    begin, end = np.repeat(head, sizes), np.repeat(head + sizes, sizes)
    rank, width = np.arange(len(order)) - begin, 1
    while width < sizes.max(initial=0):
        run = rank // width
        other = np.minimum(begin + (run ^ 1) * width, end)
        low, high = other.copy(), np.minimum(other + width, end)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            theirs, mine = place[order[middle]], place[order[open_]]
            common = common_lengths(prefix, theirs, mine)
            last = np.minimum(common, PASSAGE - 1)
            a, b = data[theirs + last], data[mine + last]
            before = (a < b) | ((common == PASSAGE) & (run[open_] % 2 == 1))
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        merged = np.empty_like(order)
        merged[begin + run // 2 * 2 * width + rank % width + low - other] = order
        order, width = merged, width * 2
    return order


def repeated_windows(anchor: np.ndarray, first: np.ndarray, lead: np.ndarray,
                     stretches: list[bytes]):
    """(stretch, start) of windows that another stretch of the same anchor contains too."""
    owner, start, data, place = stretch_windows(first, stretches)
    # Equal windows hold the anchor at the same place, so only those are compared.
    nth_anchor = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)
    group = nth_anchor[owner] * PASSAGE + (first + lead)[owner] - start
    order = suffix_order(data, place, group)
    same = np.flatnonzero(group[order][1:] == group[order][:-1])
    same = same[common_lengths(prefix_hashes(data), place[order[same]], place[order[same + 1]])
                == PASSAGE]
    same = same[np.argsort(order[same], kind="stable")]
    left, right = place[order[same]], place[order[same + 1]]
    # A pair one byte after an equal pair only has its last byte left to compare.
    head = np.ones(len(same), bool)
    head[1:] = (np.diff(left) != 1) | (np.diff(right) != 1)
    equal = data[left + PASSAGE - 1] == data[right + PASSAGE - 1]
    for at in np.array_split(np.flatnonzero(head), max(1, head.sum() // 10_000)):
        span = np.arange(PASSAGE)
        equal[at] = (data[left[at, None] + span] == data[right[at, None] + span]).all(axis=1)
    same = same[equal]
    found = np.unique(np.concatenate([order[same], order[same + 1]]))
    return owner[found], start[found]


def borders(stretches: DataFrame) -> DataFrame:
    """(row_key, start, stop) of the repeated bytes in stretches that differ.

    A task holds whole anchors and takes them as they come, STRETCHES_PER_TASK
    stretches at most.  An anchor with more of them, such as a passage that a large
    part of all texts contains, has its windows counted by Spark instead.
    """
    schema = "row_key long, start int, stop int"

    def spans(keys, start, owner):
        """First and last repeated window of every stretch: both contain the anchor,
        so all bytes between them are covered."""
        head = np.flatnonzero(np.diff(owner, prepend=-1))
        tail = np.append(head[1:], len(owner)) - 1 if len(head) else head
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[owner[head]]), pa.array(start[head].astype(np.int32)),
             pa.array((start[tail] + PASSAGE).astype(np.int32))], ["row_key", "start", "stop"])

    def compare(table):
        owner, start = repeated_windows(table["anchor"].to_numpy(), table["first"].to_numpy(),
                                        table["lead"].to_numpy(), table["bytes"].to_pylist())
        return spans(table["row_key"].to_numpy(), start, owner)

    def whole_anchors(batches):
        waiting = None
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                table = pa.Table.from_batches([part])
                table = table if waiting is None else pa.concat_tables([waiting, table])
                ids = table["anchor"].to_numpy()
                cut = int(np.flatnonzero(ids == ids[-1])[0])
                if cut:
                    yield compare(table.slice(0, cut))
                waiting = table.slice(cut)
        if waiting is not None:
            yield compare(waiting)

    def windows(batches):
        for batch in slices(batches, "bytes", 1 << 20):
            owner, start, data, place = stretch_windows(
                batch["first"].to_numpy(), batch["bytes"].to_pylist())
            hashes = span_hashes(prefix_hashes(data), place, place + PASSAGE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch[c].to_numpy()[owner]) for c in ("row_key", "anchor", "first")]
                + [pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))],
                ["row_key", "anchor", "first", "start", "hash"])

    few = (stretches.where(F.col("stretches") <= STRETCHES_PER_TASK).drop("stretches")
           .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(whole_anchors, schema))
    many = stretches.where(F.col("stretches") > STRETCHES_PER_TASK).mapInArrow(
        windows, "row_key long, anchor long, first int, start int, hash long")
    twice = stored(many.groupBy("anchor", "hash").count().where("count > 1").drop("count"),
                   "common-windows")
    return few.unionByName(
        many.join(twice, ["anchor", "hash"]).groupBy("row_key", "anchor", "first").agg(
            F.min("start").alias("start"), (F.max("start") + PASSAGE).alias("stop"))
        .select("row_key", "start", "stop"))


@stored_result("repeated-spans")
def repeated_spans(texts: DataFrame) -> DataFrame:
    """Stored (row_key, spans): where the bytes of each (row_key, text) stand elsewhere as well."""
    found = all_anchors(texts)
    stretches = stored(found.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "first", "last", "lead")).alias("_one")
    ).select("anchor", "stretch", "copies", "_one.*"), "stretches")
    copied = stretches.where("copies > 1").select("anchor", "stretch")
    whole = found.join(copied, ["anchor", "stretch"]).select(
        "row_key", F.col("first").alias("start"), (F.col("last") + PASSAGE).alias("stop"))
    differing = stored(stretches.groupBy("anchor").agg(F.count("*").alias("stretches"))
                       .where("stretches > 1"), "differing-anchors")
    places = stretches.join(differing, "anchor").groupBy("row_key").agg(F.collect_list(F.struct(
        "anchor", "stretches", "first", "last", "lead")).alias("places"))
    cut = texts.dropDuplicates(["row_key"]).join(places, "row_key").select("row_key", F.inline(F.expr(f"""
            transform(places, p -> named_struct(
              'anchor', p.anchor, 'stretches', p.stretches, 'first', p.first, 'lead', p.lead,
              'bytes', substring(text, p.first + 1, p.last - p.first + {PASSAGE})))""")))
    edges = borders(stored(cut, "differing-stretches"))
    return whole.unionByName(edges).groupBy("row_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``docs`` with ``kept_text``, n_bytes, n_removed, n_spans and kept_sha256.

    Texts are UTF-8 bytes, null ones empty.  All bytes that lie in a string of PASSAGE
    bytes with another start anywhere are removed, whichever copy comes first.  Equal
    rows are copies of each other.  With ``words``, CODES at least, passages of that many
    words are removed too, however short; white space may differ in them.  kept_sha256 covers the exact bytes; where a cut falls
    inside a character, kept_text leaves out the rest of it.
    """
    if words is not None and words < CODES:
        raise ValueError(f"words must be {CODES} or more")
    run = (words or CODES) - CODES + 1
    spans = repeated_spans(keyed(docs).select("row_key", F.encode("text", "UTF-8").alias("text")))
    fields = docs.schema.fields
    names = [f"c{k}" for k in range(len(fields))]
    rows = docs.select(*(F.col(f"`{f.name}`").alias(n) for f, n in zip(fields, names)),
                       F.coalesce("text", F.lit("")).alias("body"),
                       F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
                       .alias("row_key")).join(spans, "row_key", "left")
    if words is None:
        rows = rows.withColumn("word_spans", F.lit(None).cast(spans.schema["spans"].dataType))
    else:
        rows = rows.join(repeated_spans(coded(docs, run)).withColumnRenamed("spans", "word_spans"),
                         "row_key", "left")

    def remove(batches):
        for batch in slices(batches, "body"):
            kept, numbers = [], []
            for text, found, in_words in zip(batch["body"].cast(pa.binary()).to_pylist(),
                                             batch["spans"].to_pylist(),
                                             batch["word_spans"].to_pylist()):
                parts, at, runs = [], 0, 0
                removed_to = -1
                for start, stop in sorted([*((s["start"], s["stop"]) for s in found or ()),
                                           *word_places(text, in_words, run)]):
                    if start > removed_to:
                        parts.append(text[at:start])
                        runs += 1
                    removed_to = at = max(removed_to, stop)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                numbers.append((len(text), len(text) - len(kept[-1]), runs))
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array([k.decode(errors="ignore") for k in kept]),
                 *(pa.array(c, pa.int64()) for c in zip(*numbers)),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                [*names, "kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for f, n in zip(fields, names))
    added = ("kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    return rows.select(*names, "body", "spans", "word_spans").mapInArrow(
        remove, f"{schema}, kept_text string, n_bytes long, n_removed long, n_spans long, "
                "kept_sha256 string").select(
        *(F.col(n).alias(f.name) for f, n in zip(fields, names) if f.name not in added), *added)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too."""
    return without_repeats(documents(spark, tables_dir).select("doc_id", "text")).drop(
        "text", "kept_text")
