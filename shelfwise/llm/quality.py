"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is a few shares of its own characters and
those of the lines around it; a transition weight ties neighbouring labels together.
Labels exist for documents only, so training gives each line its document's label.
The forward-backward algorithm yields each line's probability of being good, and
their mean, weighted by line length, is the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import documents, slices, text_of
from shelfwise.llm.hashing import prefix_hashes, span_hashes, words_in

TRAINING_DOCUMENTS = 4000
TRAINING_TEXT_BYTES = 100_000
ROUNDS, STEP, DECAY = 300, 0.05, 1e-3
KEEP_SCORE = 0.3

CLASSES = ("upper", "lower", "digit", "space", "stop", "symbol", "wide")
_class = np.full(256, 5, np.uint8)
for number, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz",
                                  b"0123456789", b" \t\r\n", b".,;:'\"-?()")):
    _class[np.frombuffer(members, np.uint8)] = number
_class[128:] = 6


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, line lengths, lines per text); an empty text has one empty line.

    Features: the share of each character class, the shares of words and of words
    that repeat the one before, the logarithm of the length, and the same for the line before and after (zero beyond the text).
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    sizes = np.diff(ends, prepend=-1)
    line = np.repeat(np.arange(len(ends)), sizes)
    kinds = _class[data]
    counts = np.bincount(line * len(CLASSES) + kinds, minlength=len(ends) * len(CLASSES)).reshape(
        -1, len(CLASSES)).astype(float)
    counts[:, 3] -= 1  # the newline
    starts, stops = words_in(data)
    hashes = span_hashes(prefix_hashes(data), starts, stops)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    words, repeats = (np.bincount(line[at], minlength=len(ends)) for at in (starts, starts[again]))
    length = np.maximum(sizes - 1, 0)
    own = np.column_stack([counts, words, repeats, np.log1p(length)])
    own[:, :-1] /= np.maximum(length, 1)[:, None]
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    lines = np.diff(np.searchsorted(ends, text_ends), prepend=-1)
    first = np.zeros(len(ends), bool)
    first[np.cumsum(lines) - lines] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), length, lines


@dataclass(frozen=True)
class Chain:
    """Weights of the field: standardized line evidence and label transitions."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    together: float

    def good_lines(self, features: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Each line's probability of being good."""
        evidence = (features - self.mean) / self.scale @ self.weights
        return marginals(evidence, lines, self.together)[0]


def marginals(evidence: np.ndarray, lines: np.ndarray, together: float):
    """(P(good) of every line, P(same label as the line before), 0.5 for first lines).

    Messages are log odds; all texts take a step together, longest first.
    """
    def message(odds):
        return np.logaddexp(odds + together, 0) - np.logaddexp(odds, together)

    order = np.argsort(-lines, kind="stable")
    starts, sizes = (np.cumsum(lines) - lines)[order], lines[order]
    reach = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    forward, backward = np.zeros(len(evidence)), np.zeros(len(evidence))
    for step in range(1, len(reach)):
        at = starts[:reach[step]] + step
        forward[at] = message(forward[at - 1] + evidence[at - 1])
    for step in range(len(reach) - 1, 0, -1):
        at = starts[:reach[step]] + step
        backward[at - 1] = message(backward[at] + evidence[at])
    good = 1 / (1 + np.exp(-np.clip(forward + backward + evidence, -60, 60)))
    later = np.ones(len(evidence), bool)
    later[starts] = False
    same = np.full(len(evidence), 0.5)
    at = np.flatnonzero(later)
    left, right = forward[at - 1] + evidence[at - 1], backward[at] + evidence[at]
    equal = np.logaddexp(left + right, 0) + together
    same[at] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - equal, -60, 60)))
    return good, same


def fit(features: np.ndarray, lines: np.ndarray, labels: np.ndarray) -> Chain:
    """Maximum conditional likelihood by gradient steps with per-weight scaling."""
    mean, scale = features.mean(axis=0), features.std(axis=0)
    mean[-1], scale = 0, np.where(scale > 1e-9, scale, 1)
    x, y = (features - mean) / scale, np.repeat(labels, lines)
    weights, together = np.zeros(x.shape[1]), 0.0
    m, v = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    # Every document counts the same, however many lines it has.
    share = np.repeat(1 / lines, lines) / len(lines)
    pairs = np.ones(len(y), bool)
    pairs[np.cumsum(lines) - lines] = False
    for turn in range(1, ROUNDS + 1):
        good, same = marginals(x @ weights, lines, together)
        slope = np.append(x.T @ (share * (y - good)) - DECAY * weights,
                          (share * (1 - same))[pairs].sum() - DECAY * together)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        move = STEP * m / (1 - 0.9 ** turn) / (np.sqrt(v / (1 - 0.999 ** turn)) + 1e-8)
        weights, together = weights + move[:-1], together + move[-1]
    return Chain(mean, scale, weights, float(together))


def held_out(doc_id) -> F.Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Chain:
    """Fit on at most ``most`` labelled documents outside the held-out fifth.

    The sample is drawn by a hash of the id, from texts of TRAINING_TEXT_BYTES or
    less; only the features of its lines reach the driver.  Ids labelled both ways
    are left out.  Without any labels every document scores 0.5.
    """
    known = (labels.where("quality IS NOT NULL").groupBy("doc_id")
             .agg(F.min("quality").alias("_q"), F.max("quality").alias("_r"))
             .where("_q = _r").select("doc_id", "_q"))
    # Ids and sizes choose the sample; only then are its few texts looked up.
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("_size")
    chosen = (docs.select("doc_id", size)
              .where(~held_out(F.col("doc_id")) & (F.col("_size") <= TRAINING_TEXT_BYTES))
              .join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "_size").limit(most)
              .dropDuplicates(["doc_id"]).select("doc_id", "_q"))
    sample = (docs.select("doc_id", text_of(docs).alias("text"))
              .where(F.octet_length("text") <= TRAINING_TEXT_BYTES)
              .join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "_q").agg(F.min("text").alias("text")))

    def describe(batches):
        for batch in slices(batches, "text"):
            x, _, lines = line_features(batch["text"].cast(pa.binary()).to_pylist())
            ends = np.cumsum(lines)
            yield pa.RecordBatch.from_arrays(
                [batch["_q"].cast(pa.int32()), pa.array(
                    [x[b - n:b].astype(np.float32).tobytes() for b, n in zip(ends, lines)])],
                ["quality", "features"])

    rows = sample.mapInArrow(describe, "quality int, features binary").collect()
    width = line_features([b""])[0].shape[1]
    if not rows:
        return Chain(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    parts = [np.frombuffer(r["features"], np.float32).reshape(-1, width) for r in rows]
    return fit(np.concatenate(parts).astype(float), np.array([len(p) for p in parts]),
               np.array([r["quality"] for r in rows], float))


def score_quality(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with ``score``, the length-weighted mean of good lines (0 to 1).

    Null and empty texts are one empty line.  A column called score is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != "score"]

    def score(batches):
        for batch in slices(batches, "text"):
            texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
            x, length, lines = line_features(texts)
            first = np.cumsum(lines) - lines
            weight = length + 1.0
            scores = (np.add.reduceat(chain.good_lines(x, lines) * weight, first)
                      / np.add.reduceat(weight, first))
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(scores)],
                [*(f.name for f in kept), "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(score, f"{schema}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = score_quality(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
