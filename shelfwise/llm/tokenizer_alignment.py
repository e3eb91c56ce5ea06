"""Which tokens of two tokenizers stand for the same text, and how often.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same text.  Where tokens of
both end at the same byte, the text falls into groups; every A token of a group is linked
with every B token of it.  A first pass over the documents counts in how many of them each
pair of ids is linked.  The distinct pairs get numbers from a minimal perfect hash, counts
are vectors indexed by these numbers, and the vectors of a few tasks at a time are summed
until one is left.  A second pass aligns the documents again and looks the counts up,
comparing the stored pair each time.

Neither tokenizer joins a word with the space after it, so texts are cut there, and each
word is aligned once a task.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import pickle
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import documents, list_array, slices, stored, stored_result, text_of
from shelfwise.llm.perfect_hash import PerfectHash
from shelfwise.llm.tokens import tokenizer_file

B_IDS = 1 << 17
WORDS_KEPT = 300_000
# A task passes on what it has counted when it holds so many pairs.
PAIRS_HELD = 2_000_000
# Pairs are dealt out by A id, and at most so many are looked up in one pass.
SHARDS = 256
PAIRS_LOOKED_UP = 8_000_000
SUMMED_AT_ONCE = 64

# A space after white space stays with the word before it.
_SPACE_IN_RUN = re.compile(r"(?:^|\s) ")
_WORD_END = re.compile(r"(?<=\S) ")

# How byte-level tokenizers split a text before merging bytes, and a token without bytes.
WORD_PARTS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = ("<|endoftext|>",)

COUNT_SCHEMA = "shard int, node long, pairs array<long>, counts array<long>"
SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
RESULT_SCHEMA = f"doc_id long, text string, {', '.join(f'{s} long' for s in SUMS)}, groups_sha256 string"


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies print for each byte: itself where it is
    printable Latin-1, else the next free character from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def words_of(text: str) -> list[str]:
    """The words of a text that follows a space, each without the one space before it."""
    return _WORD_END.split(text) if _SPACE_IN_RUN.search(text) else text.split(" ")


@dataclass
class PairCounts:
    """Documents in which each pair of ids is linked, found by the pair's number."""

    index: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> PairCounts:
        """From distinct pairs; all pairs of an A id have to be among them."""
        a_ids = pairs // B_IDS
        highest = np.zeros(int(a_ids.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, a_ids, counts)
        index = PerfectHash(pairs)
        order = np.argsort(index.numbers(pairs))
        return cls(index, pairs[order], counts[order], (counts == highest[a_ids])[order])

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, whether it is its A id's highest); zero for pairs not in here."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.index.numbers(pairs)
        known = self.pairs[at] == pairs
        return np.where(known, self.counts[at], 0), known & self.best[at]


@functools.cache
def _tokenizers(a_file: str, b_file: str) -> tuple:
    """Both tokenizers of this process, and the bytes and lengths of their tokens by id.

    In a byte-level vocabulary ids follow the order of merges, so they serve as ranks for
    the tiktoken library, which is several times faster on single words.
    """
    from sentencepiece import SentencePieceProcessor
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    places = _byte_characters()
    named = Tokenizer.from_file(a_file).get_vocab(with_added_tokens=False)
    ranks = {bytes(map(places.__getitem__, token)): i for token, i in named.items()
             if places.keys() >= set(token) and token not in SPECIAL}
    a = Encoding("words", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})
    b = SentencePieceProcessor(model_file=b_file)
    spellings = [sorted(ranks, key=ranks.__getitem__),
                 [_piece_bytes(b.id_to_piece(i)) for i in range(b.get_piece_size())]]
    return a, b, spellings, [np.array(list(map(len, of))) for of in spellings]


class WordAligner:
    """Aligned words of one task, in rows of ``sums``, ``links`` and ``groups``."""

    def __init__(self, a_file: str, b_file: str, counts: PairCounts | None = None):
        self._a, self._b, self._spellings, self._lengths = _tokenizers(a_file, b_file)
        self._counts = counts
        self.clear()

    def clear(self) -> None:
        self._rows: dict[str, int] = {}
        self.sums = np.zeros((0, len(SUMS)), np.int64)
        self.valid = np.zeros(0, bool)
        self.groups: list[str] = []
        self.links, self.link_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def rows(self, words: list[str]) -> np.ndarray:
        """Each word's row; new words are aligned first."""
        new = list(set(words).difference(self._rows))
        if new:
            self._align(new)
        return np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))

    def _align(self, words: list[str]) -> None:
        # An empty word is a space at the end of a text.
        encoded = ([self._a.encode_ordinary(f" {w}") for w in words],
                   [p or [self._b.piece_to_id("▁")] for p in self._b.encode(words, num_threads=1)])
        ids = [np.fromiter(itertools.chain.from_iterable(of), np.int64) for of in encoded]
        sizes = [np.array(list(map(len, of)), np.int64) for of in encoded]
        valid = self._spelled(words, ids, sizes)
        tokens = [i[np.repeat(valid, n)] for i, n in zip(ids, sizes)]
        sizes = [n * valid for n in sizes]
        ends = [np.cumsum(lengths[i]) for i, lengths in zip(tokens, self._lengths)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(shared, e) for e in ends)
        in_a, in_b = (np.bincount(g, minlength=len(shared)) for g in (group_a, group_b))
        # Every A token meets the B tokens of its group in turn.
        turns = in_b[group_a]
        first = (np.cumsum(in_b) - in_b)[group_a]
        partner = np.arange(turns.sum()) + np.repeat(first - np.cumsum(turns) + turns, turns)
        links = np.repeat(tokens[0], turns) * B_IDS + tokens[1][partner]
        token_word = np.repeat(np.arange(len(words)), sizes[0])
        n_links = np.bincount(token_word, turns, len(words)).astype(np.int64)
        last_a = np.cumsum(in_a) - 1
        n_groups = np.bincount(token_word[last_a], minlength=len(words))
        ends_of_links = np.cumsum(n_links)
        sums = np.zeros((len(words), len(SUMS)), np.int64)
        sums[:, :4] = np.column_stack([*sizes, n_groups, n_links])
        if self._counts is None:
            self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + ends_of_links])
            self.links = np.concatenate([self.links, links])
        else:
            link_word = np.repeat(np.arange(len(words)), n_links)
            count, best = self._counts.look_up(links)
            np.add.at(sums[:, 4], link_word, best)
            np.add.at(sums[:, 5], link_word, count)
            self.groups += self._listed(tokens, (group_a, group_b), (in_a, in_b), sizes)
        self._rows.update(zip(words, range(len(self.sums), len(self.sums) + len(words))))
        self.sums, self.valid = np.concatenate([self.sums, sums]), np.concatenate([self.valid, valid])

    def _spelled(self, words: list[str], ids: list[np.ndarray], sizes: list[np.ndarray]) -> np.ndarray:
        """Whether both tokenizers' tokens spell out each word after its space."""
        texts = [f" {w}".encode() for w in words]
        valid = np.ones(len(words), bool)
        for flat, count, spelling in zip(ids, sizes, self._spellings):
            spelled = list(map(spelling.__getitem__, flat.tolist()))
            if b"".join(spelled) != b"".join(texts):
                cuts = [0, *np.cumsum(count).tolist()]
                valid &= [b"".join(spelled[a:b]) == t for a, b, t in zip(cuts, cuts[1:], texts)]
        return valid

    @staticmethod
    def _listed(tokens, groups, counts, sizes) -> list[str]:
        """Each word's groups as ``a1,a2|b1;``, one after the other."""
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        mark = np.full(len(order), ",")
        ends = np.cumsum(np.column_stack(counts).ravel()) - 1
        mark[ends[::2]], mark[ends[1::2]] = "|", ";"
        listed = [f"{i}{m}" for i, m in zip(np.concatenate(tokens)[order].tolist(), mark.tolist())]
        cuts = [0, *np.cumsum(sizes[0] + sizes[1]).tolist()]
        return ["".join(listed[a:b]) for a, b in zip(cuts, cuts[1:])]

    def documents(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(rows of all words, number of words of each text, whether the text has tokens)."""
        if len(self._rows) > WORDS_KEPT:
            self.clear()
        words = list(map(words_of, texts))
        rows = self.rows([w for of in words for w in of])
        sizes = np.array(list(map(len, words)), np.int64)
        wrong = np.add.reduceat(~self.valid[rows], np.cumsum(sizes) - sizes)
        return rows, sizes, (wrong == 0) & np.array([t != "" for t in texts])


def _distinct_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts of the same pairs, in a vector indexed by the pairs' perfect hash."""
    pairs = np.unique(np.concatenate([p for p, _ in parts]))
    index = PerfectHash(pairs)
    stored_pairs, total = np.empty_like(pairs), np.zeros(len(pairs), np.int64)
    stored_pairs[index.numbers(pairs)] = pairs
    for own, counts in parts:
        total[index.numbers(own)] += counts
    return stored_pairs, total


def _count_rows(node: int, pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for every shard that has pairs."""
    shard = pairs // B_IDS % SHARDS
    order = np.argsort(shard, kind="stable")
    present, sizes = np.unique(shard, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(present, pa.int32()), pa.array(np.full(len(present), node), pa.int64()),
         list_array(pairs[order], sizes, pa.int64()), list_array(counts[order], sizes, pa.int64())],
        ["shard", "node", "pairs", "counts"])


def linked_pairs(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """(shard, node, pairs, counts): for each task, how many of its documents link each pair."""
    def count(batches):
        aligner, node = WordAligner(a_file, b_file), TaskContext.get().partitionId()
        parts, held = [], 0
        for batch in slices(batches, "text"):
            rows, sizes, has_tokens = aligner.documents(batch["text"].to_pylist())
            doc = np.repeat(np.arange(len(sizes)), sizes)
            used = has_tokens[doc]
            word = np.unique(doc[used] * len(aligner.sums) + rows[used])
            doc, row = word // len(aligner.sums), word % len(aligner.sums)
            first, turns = aligner.link_ends[row], aligner.sums[row, 3]
            at = np.arange(turns.sum()) + np.repeat(first - np.cumsum(turns) + turns, turns)
            linked = np.unique((np.repeat(doc, turns) << 40) | aligner.links[at]) & ((1 << 40) - 1)
            parts.append(np.unique(linked, return_counts=True))
            held += len(parts[-1][0])
            if held > PAIRS_HELD:
                parts = [_distinct_counts(parts)]
                held = len(parts[0][0])
                if held > PAIRS_HELD // 2:
                    yield _count_rows(node, *parts.pop())
                    held = 0
        if held:
            yield _count_rows(node, *_distinct_counts(parts))

    return docs.select("text").mapInArrow(count, COUNT_SCHEMA)


def summed(counts: DataFrame) -> DataFrame:
    """One row per shard: the vectors of a few nodes at a time are added until one is left."""
    def add(table: pa.Table) -> pa.Table:
        pairs, numbers = (table[name].combine_chunks() for name in ("pairs", "counts"))
        cuts = pairs.offsets.to_numpy()
        values, numbers = pairs.values.to_numpy(), numbers.values.to_numpy()
        total = _distinct_counts([(values[a:b], numbers[a:b]) for a, b in zip(cuts, cuts[1:])])
        return pa.Table.from_batches([_count_rows(table["node"][0].as_py(), *total)])

    last = counts.agg(F.max("node")).first()[0] or 0
    while True:
        last //= SUMMED_AT_ONCE
        counts = stored(counts.withColumn("node", F.floor(F.col("node") / SUMMED_AT_ONCE))
                        .groupBy("shard", "node").applyInArrow(add, COUNT_SCHEMA), "pair-counts")
        if not last:
            return counts


def count_tables(totals: DataFrame) -> list[bytes]:
    """Tables for looking pairs up, each with all pairs of its A ids and of bounded size.

    The two vocabularies bound a shard's pairs, so a table holds 8 million pairs at most.
    """
    def build(table: pa.Table) -> pa.Table:
        pairs, counts = (table[name].combine_chunks().flatten().to_numpy() for name in ("pairs", "counts"))
        return pa.table({"table": pa.array([pickle.dumps(PairCounts.of(pairs, counts))], pa.binary())})

    shards, load = [[]], 0
    for shard, size in totals.select("shard", F.size("pairs")).orderBy("shard").collect():
        if load + size > PAIRS_LOOKED_UP and shards[-1]:
            shards.append([])
            load = 0
        shards[-1].append(shard)
        load += size
    return [totals.where(F.col("shard").isin(part)).groupBy().applyInArrow(build, "table binary").first()[0]
            if part else pickle.dumps(PairCounts.of(*np.zeros((2, 0), np.int64))) for part in shards]


@stored_result("aligned-documents")
def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How each document's tokens of A and B correspond.

    Returns doc_id, the numbers of A tokens, B tokens, groups and links, ``n_best`` (links
    whose pair is linked in as many documents as any pair of that A token), ``count_sum``
    (those document counts, summed over the links) and ``groups_sha256``, the SHA-256 of the
    groups' ids.  A text has no tokens if it is null or empty, or if the tokens of A or B
    don't spell it out; its numbers are zero and its checksum is empty.  Repeated rows count
    as documents of their own, null ids stay null, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
    tables = count_tables(summed(stored(linked_pairs(docs, a_file, b_file), "linked-pairs")))
    docs = docs.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for left, table in zip(reversed(range(len(tables))), tables):
        docs = _with_counts(docs, a_file, b_file, table, keep_text=left > 0)
        if left:
            docs = stored(docs, "counted-documents")
    return docs.drop("text")


def _with_counts(docs: DataFrame, a_file: str, b_file: str, table: bytes, keep_text: bool) -> DataFrame:
    """Align once more and add what one table knows to ``n_best`` and ``count_sum``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def score(batches):
        aligner = WordAligner(a_file, b_file, pickle.loads(shared.value))
        for batch in slices(batches, "text"):
            rows, sizes, has_tokens = aligner.documents(batch["text"].to_pylist())
            ends = np.cumsum(sizes)
            sums = np.add.reduceat(aligner.sums[rows], ends - sizes) * has_tokens[:, None]
            for column, name in ((4, "n_best"), (5, "count_sum")):
                sums[:, column] += batch[name].to_numpy()
            groups = list(map(aligner.groups.__getitem__, rows.tolist()))
            digests = [hashlib.sha256("".join(groups[b - n:b])[:-1].encode()).hexdigest() if ok else ""
                       for b, n, ok in zip(ends.tolist(), sizes.tolist(), has_tokens.tolist())]
            text = batch["text"] if keep_text else pa.nulls(len(sizes), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], text, *(pa.array(s) for s in sums.T), pa.array(digests)],
                ["doc_id", "text", *SUMS, "groups_sha256"])

    return docs.select("doc_id", "text", "n_best", "count_sum").mapInArrow(score, RESULT_SCHEMA)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents, aligned between a byte-level and a piece tokenizer."""
    return align(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"),
                 tokenizer_file("piece_bpe_32k.model"))
