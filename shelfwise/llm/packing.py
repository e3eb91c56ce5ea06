"""Packing tokenized documents into fixed-length training sequences.

A document longer than a sequence fills whole sequences first; only its tail
shares one.  Which tails go together is a cutting-stock problem over the histogram
of tail lengths, counted in steps of GRAIN tokens.  It is solved by column
generation: a linear program over the patterns known so far gives each length a
price, a knapsack dynamic program finds the best pattern at these prices, and the
loop ends when no pattern pays or the bound is close.  The histogram has
SEQUENCE_TOKENS / GRAIN entries at most, so this part stays small however many
documents there are.  Rounded pattern counts are then assigned to tails by their
rank within their length, a formula that every task applies on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import documents, list_array, slices, stored, text_of
from shelfwise.llm.token_files import with_ids_crc32
from shelfwise.llm.tokens import BATCH_BYTES, tokenizer_file, with_end, word_encoder

SEQUENCE_TOKENS = 1024
GRAIN = 8
ROOM = SEQUENCE_TOKENS // GRAIN
CLOSE_ENOUGH = 1e-3


def best_pattern(prices: np.ndarray, lengths: np.ndarray, room: int) -> np.ndarray:
    """How often to take each length so that the total price is highest and
    the lengths fit into ``room`` (unbounded knapsack over capacities)."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(int(lengths.min()), room + 1):
        fitting = np.searchsorted(lengths, space, side="right")
        gains = value[space - lengths[:fitting]] + prices[:fitting]
        k = int(gains.argmax())
        if gains[k] > value[space - 1]:
            value[space], choice[space] = gains[k], k
        else:
            value[space] = value[space - 1]
    pattern, space = np.zeros(len(lengths)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[choice[space]] += 1
            space -= int(lengths[choice[space]])
    return pattern


def cutting_stock(lengths: np.ndarray, counts: np.ndarray, room: int):
    """Patterns (one per column) and how often the linear program uses each.

    ``lengths`` must ascend and lie in 1..room.  Stops within CLOSE_ENOUGH of
    the least possible number of sequences.
    """
    patterns = np.diag((room // lengths).astype(float))
    inverse = np.diag(1.0 / np.diag(patterns))
    used = counts / np.diag(patterns)
    bound = float(lengths @ counts) / room
    while True:
        prices = inverse.sum(axis=0)
        new = best_pattern(prices, lengths, room)
        worth = float(prices @ new)
        bound = max(bound, used.sum() / worth)
        if worth <= 1 + 1e-9 or used.sum() <= bound * (1 + CLOSE_ENOUGH):
            return patterns, used
        step = inverse @ new
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = new


def plan_tails(histogram: dict[int, int], room: int = ROOM) -> dict[int, np.ndarray]:
    """Runs of equal sequences for each length.

    A run is a row (first rank, first sequence, tails of this length in each
    sequence, position of the first): tails from that rank on fill sequences from
    that number on.  Pattern counts are rounded down, then up where enough tails are
    left; what still remains (a few patterns at most) is filled longest first.
    """
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[k] for k in lengths.tolist()], np.int64)
    patterns, used = cutting_stock(lengths, left, room)
    runs: dict[int, list] = {k: [] for k in lengths.tolist()}
    taken, sequence = np.zeros_like(left), 0

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal sequence
        position = 0
        for k in np.flatnonzero(pattern).tolist():
            runs[int(lengths[k])].append((taken[k], sequence, pattern[k], position))
            position += int(pattern[k])
        taken[:] += times * pattern
        left[:] -= times * pattern
        sequence += times

    whole = np.floor(used + 1e-9).astype(np.int64)
    for more, order in ((False, range(len(used))), (True, np.argsort(whole - used))):
        for j in order:
            pattern = patterns[:, j].astype(np.int64)
            parts = np.flatnonzero(pattern)
            times = min(1 if more else int(whole[j]), int((left[parts] // pattern[parts]).min()))
            if times > 0:
                use(pattern, times)
    while left.any():
        pattern, space = np.zeros_like(left), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], space // lengths[k])
            space -= int(pattern[k] * lengths[k])
        parts = np.flatnonzero(pattern)
        use(pattern, int((left[parts] // pattern[parts]).min()))
    return {k: np.array(v, np.int64) for k, v in runs.items()}


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Stored rows of token ids, numbered within their task, with each document's
    rank there among tails of the same length and in whole sequences."""
    def encode(batches):
        part, rows, whole, seen = TaskContext.get().partitionId(), 0, 0, {}
        encoder = word_encoder(tokenizer)
        for batch in slices(batches, "text", BATCH_BYTES):
            ids, sizes = with_end(*encoder.encode_column(batch["text"]), end_id)
            steps = -(-(sizes % SEQUENCE_TOKENS) // GRAIN)
            ranks = []
            for step in steps.tolist():
                ranks.append(seen.get(step, 0))
                seen[step] = ranks[-1] + 1
            wholes = sizes // SEQUENCE_TOKENS
            ends = whole + np.cumsum(wholes)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(sizes), part, np.int32)),
                 pa.array(np.arange(rows, rows + len(sizes))), pa.array(steps.astype(np.int32)),
                 pa.array(ranks, pa.int64()), pa.array(wholes), pa.array(ends - wholes),
                 pa.array(sizes), list_array(ids.view(np.int32), sizes, pa.int32())],
                ["doc_id", "part", "row", "steps", "tail_rank", "wholes", "whole_rank",
                 "doc_tokens", "token_ids"])
            rows, whole = rows + len(sizes), int(ends[-1])

    return stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
        .mapInArrow(encode, "doc_id long, part int, row long, steps int, tail_rank long, "
                            "wholes long, whole_rank long, doc_tokens long, "
                            "token_ids array<int>"), "packing-tokens")


def placed_tails(tokens: DataFrame) -> DataFrame:
    """(part, row, sequence, offset) of every tail, and where the row's whole
    sequences start.  Works on counts and lengths, without token ids.

    Tails get even sequence numbers and whole sequences odd ones.
    """
    counts = tokens.groupBy("part", "steps").agg(
        F.count("*").alias("_n"), F.sum("wholes").alias("_w"))
    runs = plan_tails({r["steps"]: r["_n"] for r in counts.where("steps > 0").groupBy("steps")
                       .agg(F.sum("_n").alias("_n")).collect()})
    earlier = Window.partitionBy("steps").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = counts.groupBy("part").agg(F.sum("_w").alias("_w")).select(
        "part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_wholes_before"))
    per_length = counts.select("part", "steps", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                               .alias("_tails_before")).join(per_part, "part")
    ranked = tokens.join(per_length, ["part", "steps"]).select(
        "part", "row", "steps", (F.col("doc_tokens") % SEQUENCE_TOKENS).alias("tail"),
        (F.col("tail_rank") + F.col("_tails_before")).alias("rank"),
        (F.col("whole_rank") + F.col("_wholes_before")).alias("first_whole"))

    def assign(batches):
        for batch in batches:
            steps, ranks = batch["steps"].to_numpy(), batch["rank"].to_numpy()
            sequence, slot = np.full(len(steps), -1), np.zeros(len(steps), np.int64)
            for step in np.unique(steps[steps > 0]).tolist():
                at = np.flatnonzero(steps == step)
                run = runs[step][np.searchsorted(runs[step][:, 0], ranks[at], side="right") - 1]
                nth = ranks[at] - run[:, 0]
                sequence[at] = run[:, 1] + nth // run[:, 2]
                slot[at] = run[:, 3] + nth % run[:, 2]
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch["row"], batch["tail"], batch["first_whole"],
                 pa.array(sequence), pa.array(slot)],
                ["part", "row", "tail", "first_whole", "sequence", "slot"])

    tails = ranked.mapInArrow(assign, "part int, row long, tail long, first_whole long, "
                                      "sequence long, slot long")
    shared = Window.partitionBy("sequence").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    columns = ["part", "row", "first_whole", "sequence"]
    return (tails.where("sequence >= 0")
            .select(*columns, F.coalesce(F.sum("tail").over(shared), F.lit(0)).alias("offset"))
            .unionByName(tails.where("sequence < 0")
                         .select(*columns, F.lit(0).cast("long").alias("offset"))))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Pieces of documents placed in sequences of at most SEQUENCE_TOKENS ids.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset, token_ids.
    A null text is empty and gives the end id alone; equal rows are separate
    documents; other columns of ``docs`` are ignored.
    """
    tokens = tokenized(docs, tokenizer, end_id)
    pieces = F.expr(f"""
        transform(sequence(0, wholes - IF(doc_tokens % {SEQUENCE_TOKENS} = 0, 1, 0)), k ->
          named_struct(
            'start', k * {SEQUENCE_TOKENS},
            'length', least({SEQUENCE_TOKENS}, doc_tokens - k * {SEQUENCE_TOKENS}),
            'doc_tokens', doc_tokens,
            'sequence_id', IF(k < wholes, 2 * (first_whole + k) + 1, 2 * sequence),
            'offset', IF(k < wholes, 0L, offset),
            'token_ids', slice(token_ids, int(k * {SEQUENCE_TOKENS} + 1), {SEQUENCE_TOKENS})))""")
    return (tokens.join(placed_tails(tokens), ["part", "row"])
            .select("doc_id", F.inline(pieces)))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place and the checksum of its ids."""
    return with_ids_crc32(pack(documents(spark, tables_dir),
                               tokenizer_file("byte_bpe_50k.json")))
