"""Near-duplicate documents by an LSH forest over MinHash signatures.

Equal shingle sets are merged first, so copies cost nothing more.  Every other set gets
a signature, and its parts are sorted in TREES different orders.  Sets with similar
contents share long prefixes there and stand side by side; where a region is crowded,
the neighbours of a set are those that share a longer prefix.  Each set is first
compared with a few neighbours, however many sets resemble it.  Similarities are
confirmed on whole sets, nearest neighbours first; other pairs are only compared if
they would join two groups.

An original can have more edited copies than it has neighbours, and these need not
resemble each other.  Where more sets share a prefix than neighbours were compared, all
of them are therefore compared with the sets that have most links there.  Sets of such
regions that are still in different groups are then compared wherever they share one of
their rarest shingles, which every similar pair does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import documents, keyed, slices, stored, stored_result
from shelfwise.llm.components import components
from shelfwise.llm.hashing import mixed, prefix_hashes, span_hashes, words_in
from shelfwise.operators.skew import dealt_out

TREES, DEPTH, LEAST_DEPTH = 20, 8, 3
HASHES = 64
NEIGHBOURS = 5
# Sets of different groups that all others in a crowded region are compared with at a time.
CENTRES = 4
# Links for each set still apart from others in its region, up to which a round of centres is the last.
FEW_LINKS = 0.01
SIMILAR_PERCENT = 80
SET_BYTES, PART_BYTES = 16, 2
_random = np.random.default_rng(7)
_seeds = _random.integers(1, 1 << 63, (HASHES, 2), dtype=np.uint64) | np.uint64(1)
_orders = np.stack([_random.permutation(HASHES)[:DEPTH] for _ in range(TREES)])
_JOIN = np.uint64(0x2545F4914F6CDD1D)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending within each text, and each text's number.

    A-Z count as a-z.  A text of fewer than ``width`` words has one shingle, all its
    words; a text without words has none.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    starts, ends = words_in(data)
    words = span_hashes(prefix_hashes(data), starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    upto = np.searchsorted(starts, text_ends)
    counts = np.diff(upto, prepend=0)
    text = np.repeat(np.arange(len(texts)), counts)
    hashes, owners = [], []
    for size in range(1, width + 1):
        # Longer texts have full shingles only, a shorter one a single shingle.
        first = (np.flatnonzero(np.arange(len(words)) + width <= upto[text]) if size == width
                 else (upto - counts)[counts == size])
        total = np.full(len(first), size, np.uint64)
        for k in range(size):
            total = total * _JOIN + words[first + k]
        hashes.append(mixed(total))
        owners.append(text[first])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.bincount(owners, minlength=len(texts))


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """HASHES minimum values of 16 bits for every non-empty set."""
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    result = np.empty((len(first), HASHES), ">u2")
    for k, (seed, factor) in enumerate(_seeds):
        least = np.minimum.reduceat((hashes ^ seed) * factor, first) if len(first) else first
        # The least value's own top bits are nearly always zero.
        result[:, k] = mixed(np.asarray(least, np.uint64)) >> np.uint64(48)
    return result


def described(docs: DataFrame, width: int) -> DataFrame:
    """Stored (doc_id, row_key, n_shingles, set_key, signature) of every document.

    ``set_key`` is equal for equal sets and null for an empty one.
    """
    def describe(batches):
        for batch in slices(batches, "text"):
            hashes, sizes = shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), width)
            some = sizes > 0
            first = (np.cumsum(sizes) - sizes)[some]
            keys = np.zeros((len(first), 2), np.uint64)
            if len(first):
                keys[:, 0] = np.add.reduceat(hashes, first)
                keys[:, 1] = np.add.reduceat(mixed(hashes + _JOIN), first)
            set_keys, signs = np.full((2, len(sizes)), None, object)
            set_keys[some] = [k.tobytes() for k in keys]
            signs[some] = [s.tobytes() for s in signatures(hashes, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array(sizes.astype(np.int64)),
                 pa.array(set_keys, pa.binary()), pa.array(signs, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "set_key", "signature"])

    return stored(keyed(docs).mapInArrow(
        describe, "doc_id long, row_key long, n_shingles long, set_key binary, signature binary"),
        "shingle-signatures")


def neighbours(sets: DataFrame) -> DataFrame:
    """Candidate pairs (a, b, votes) of set keys; votes counts the orders they share.

    One sort holds all orders: a row's place is the order's number, the signature in
    that order and the set key, so equal signatures can still lie in different tasks.
    """
    shared = 1 + LEAST_DEPTH * PART_BYTES
    place_bytes = 1 + DEPTH * PART_BYTES + SET_BYTES

    def places(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), ">u2").reshape(
                -1, HASHES)
            keys = np.frombuffer(b"".join(batch["set_key"].to_pylist()), np.uint8).reshape(
                -1, SET_BYTES)
            for tree, order in enumerate(_orders):
                rows = np.hstack([np.full((len(keys), 1), tree, np.uint8),
                                  np.ascontiguousarray(signs[:, order]).view(np.uint8), keys])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(bytes, rows), pa.binary())], ["place"])

    def adjacent(batches):
        """Pairs in a task's part of the order, and its first and last places."""
        last = np.empty((0, place_bytes), np.uint8)
        begun = False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.vstack([last, np.frombuffer(
                b"".join(batch["place"].to_pylist()), np.uint8).reshape(-1, place_bytes)])
            pairs = [], []
            for gap in range(1, NEIGHBOURS + 1):
                at = np.arange(max(0, len(last) - gap), len(rows) - gap)
                at = at[(rows[at, :shared] == rows[at + gap, :shared]).all(axis=1)]
                pairs[0].append(rows[at, -SET_BYTES:])
                pairs[1].append(rows[at + gap, -SET_BYTES:])
            a, b = (list(map(bytes, np.vstack(p))) for p in pairs)
            edge = [] if begun else list(map(bytes, rows[:NEIGHBOURS]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a + edge, pa.binary()), pa.array(b + [None] * len(edge), pa.binary())],
                ["a", "b"])
            last, begun = rows[-NEIGHBOURS:], True
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(bytes, last), pa.binary()), pa.nulls(len(last), pa.binary())],
            ["a", "b"])

    found = stored(sets.select("set_key", "signature").mapInArrow(places, "place binary")
                   .repartitionByRange("place").sortWithinPartitions("place")
                   .mapInArrow(adjacent, "a binary, b binary"), "forest-neighbours")
    # A few places for each task, enough to pair sets on both sides of a border.
    edges = found.where("b IS NULL").select("a").distinct()
    order = Window.orderBy("a")
    crossing = edges.withColumn("_next", F.array(
        *(F.lead("a", gap).over(order) for gap in range(1, NEIGHBOURS + 1)))).select(
        "a", F.explode("_next").alias("b"))
    crossing = crossing.where(F.expr(
        f"substring(a, 1, {shared}) = substring(b, 1, {shared})")).select(
        *(F.expr(f"substring({c}, {place_bytes - SET_BYTES + 1})").alias(c) for c in "ab"))
    return (found.where("b IS NOT NULL").unionByName(crossing)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where("a != b").groupBy("a", "b").agg(F.count("*").alias("votes")))


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def compare(batches):
        for whole in batches:
            for batch in slices(iter([whole]), "text_a"):
                both = [t for pair in zip(*(batch[c].cast(pa.binary()).to_pylist()
                                            for c in ("text_a", "text_b"))) for t in pair]
                hashes, sizes = shingle_sets(both, width)
                pair = np.repeat(np.arange(len(both)) // 2, sizes)
                order = np.lexsort((hashes, pair))
                hashes, pair = hashes[order], pair[order]
                twice = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
                common = np.bincount(pair[1:][twice], minlength=batch.num_rows)
                union = sizes[::2] + sizes[1::2] - common
                near = pa.array(100 * common >= percent * union)
                yield pa.RecordBatch.from_arrays(
                    [batch[c].filter(near) for c in "ab"], ["a", "b"])

    def side(name):
        return texts.select(F.col("set_key").alias(name), F.col("text").alias(f"text_{name}"))

    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def crowded_regions(sets: DataFrame) -> DataFrame:
    """Stored (region, set_key) of regions where neighbours alone leave pairs out.

    A region holds the sets with equal first LEAST_DEPTH parts in one order.
    """
    places = sets.select("set_key", F.explode(F.array(*(
        F.xxhash64(F.lit(tree), *(F.expr(f"substring(signature, {part * PART_BYTES + 1}, {PART_BYTES})")
                                  for part in order[:LEAST_DEPTH].tolist()))
        for tree, order in enumerate(_orders)))).alias("region"))
    crowded = places.groupBy("region").count().where(F.col("count") > NEIGHBOURS + 1)
    return stored(places.join(dealt_out(crowded.select("region")), "region"), "crowded-regions")


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs without those whose signatures rule out ``percent`` percent.

    Equal parts of two signatures are binomial; six deviations below the mean are
    allowed.
    """
    share = percent / 100
    least = HASHES * share - 6 * (HASHES * share * (1 - share)) ** 0.5

    def compare(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[f"_{c}"].to_pylist()), ">u2").reshape(-1, HASHES)
                    for c in "ab")
            near = pa.array((a == b).sum(axis=1) >= least)
            yield pa.RecordBatch.from_arrays([batch[c].filter(near) for c in "ab"], ["a", "b"])

    def side(name):
        return sets.select(F.col("set_key").alias(name), F.col("signature").alias(f"_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "_a", "_b").mapInArrow(
        compare, "a binary, b binary")


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (node, label) after joining those that (a, b) ``links`` connect.

    Whole groups are joined, so of all links between two groups one is followed.
    """
    def side(name):
        return groups.select(F.col("node").alias(name), F.col("label").alias(f"_{name}"))

    between = links.join(side("a"), "a", "left").join(side("b"), "b", "left").select(
        F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")).where("a != b")
    joined = components(between).select(F.col("node").alias("label"), F.col("label").alias("_new"))
    moved = groups.join(joined, "label", "left").select(
        "node", F.coalesce("_new", "label").alias("label"))
    added = joined.withColumnRenamed("label", "node").join(groups, "node", "left_anti").select(
        "node", F.col("_new").alias("label"))
    return stored(moved.unionByName(added), "groups")


def degrees_in(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("a", "b")).alias("set_key"), F.lit(1).alias("degree"))


def linked_by_centres(sets: DataFrame, groups: DataFrame, links: DataFrame, texts: DataFrame,
                      width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``groups`` joined by the links of crowded regions' centres, and (set_key, label) of
    the sets whose regions still hold several groups.

    In each round the sets with most links in a region, one of a group, are compared with
    all sets there that belong to other groups.  None is taken twice in a region.  Rounds
    end when they hardly join anything; pairs that are left are found by
    ``sharing_rare_shingles``.
    """
    regions, taken, degrees = crowded_regions(sets), None, degrees_in(links)
    while True:
        degrees = stored(degrees.groupBy("set_key").agg(F.sum("degree").alias("degree")), "degrees")
        placed = (regions.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
                  .join(degrees, "set_key", "left")
                  .select("region", "set_key", F.coalesce("label", "set_key").alias("label"), "degree"))
        split = placed.groupBy("region").agg(
            F.min("label").alias("_least"), F.max("label").alias("_most")).where("_least != _most")
        placed = stored(placed.join(dealt_out(split.select("region")), "region"), "region-members")
        free = placed.where("degree IS NOT NULL")
        if taken is not None:
            free = free.join(taken, ["region", "set_key"], "left_anti")
        best = Window.partitionBy("region").orderBy(F.desc("_best"))
        centres = stored(free.groupBy("region", "label").agg(
            F.max(F.struct("degree", "set_key")).alias("_best"))
            .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= CENTRES)
            .select("region", F.col("_best.set_key").alias("centre"),
                    F.col("label").alias("_group")), "region-centres")
        met = placed.join(centres, "region").where("label != _group").select(
            F.col("set_key").alias("a"), F.col("centre").alias("b")).distinct()
        more = stored(confirmed(alike(met, sets, percent), texts, width, percent), "links")
        unsettled = placed.select("set_key").distinct()
        if (n_more := more.count()):
            groups = merged(groups, more)
        if n_more <= FEW_LINKS * unsettled.count():
            return groups, unsettled.join(
                groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
                "set_key", F.coalesce("label", "set_key").alias("label"))
        degrees = degrees.unionByName(degrees_in(more))
        tried = centres.select("region", F.col("centre").alias("set_key"))
        taken = tried if taken is None else taken.unionByName(tried)


def sharing_rare_shingles(members: DataFrame, texts: DataFrame, width: int,
                          percent: int) -> DataFrame:
    """Every pair (a, b) of ``members`` in different groups that can be similar enough.

    With all shingles ordered from rare to frequent, two sets that have ``percent``
    percent in common share one of the first shingles of both.  Pages from one template
    therefore meet only if they also share some of what the template does not contain.
    """
    def explode(batches):
        for whole in batches:
            for batch in slices(iter([whole]), "text"):
                hashes, sizes = shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), width)
                at = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [batch["set_key"].take(at), batch["label"].take(at),
                     pa.array(np.repeat(sizes, sizes).astype(np.int64)), pa.array(hashes.view(np.int64))],
                    ["set_key", "label", "size", "shingle"])

    shingles = stored(members.join(texts, "set_key").select("set_key", "label", "text").mapInArrow(
        explode, "set_key binary, label binary, size long, shingle long"), "shingles")
    # The largest group with a shingle meets the others there, but not itself.
    repeated = shingles.groupBy("shingle", "label").agg(F.count("*").alias("_n")).groupBy(
        "shingle").agg(F.sum("_n").alias("_sets"), F.count("*").alias("_groups"),
                       F.max(F.struct("_n", "label"))["label"].alias("_largest")).where("_sets > 1")
    own = Window.partitionBy("set_key")
    # Shingles of one set only come first and meet nothing, so they are counted, not kept.
    first = stored(
        shingles.join(dealt_out(repeated), "shingle")
        .withColumn("_rank", F.col("size") - F.count("*").over(own)
                    + F.row_number().over(own.orderBy("_sets", "shingle")))
        .where(f"_groups > 1 AND _rank <= size - ceil({percent} * size / 100) + 1")
        .select("shingle", "set_key", "label", "size", "_rank",
                (F.col("label") == F.col("_largest")).alias("_main"),
                F.expr(f"_rank <= size - ceil({2 * percent} * size / {100 + percent}) + 1").alias("_early")),
        "rare-shingles")

    def side(name):
        return first.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in (
            "set_key", "label", "size", "_main", "_early", "_rank")))

    # Each shingle gives a pair once.  Up to the last one shared here all shared ones are
    # counted; after it no more can follow than the smaller rest of both sets.
    return side("a").where("NOT _main_a").join(side("b"), "shingle").where(
        "label_a != label_b AND (_main_b OR set_key_a < set_key_b)"
        f" AND 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
        " AND (_early_a OR size_a > size_b) AND (_early_b OR size_b > size_a)").groupBy(
        F.least("set_key_a", "set_key_b").alias("a"), F.greatest("set_key_a", "set_key_b").alias("b"),
        F.expr("size_a + size_b").alias("_sizes")).agg(
        F.count("*").alias("_common"),
        F.min(F.expr("least(size_a - _rank_a, size_b - _rank_b)")).alias("_left")).where(
        f"{100 + percent} * (_common + _left) >= {percent} * _sizes").select("a", "b")


@stored_result("duplicate-groups")
def near_duplicate_groups(docs: DataFrame, width: int = 5,
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id, component_key, kept) of every document.

    Documents are linked when their shingle sets have at least ``percent`` percent in
    common; component_id is the least doc_id that links lead to,
    component_key that row's key.  A document without
    words is linked with nothing.  Equal rows form one group.  Other columns of
    ``docs`` are ignored.
    """
    rows = described(docs, width)
    sets = stored(rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "row_key")).alias("_first"), F.first("signature").alias(
            "signature")).select("set_key", "_first.*", "signature"), "shingle-sets")
    pairs = stored(neighbours(sets), "candidate-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    texts = stored(keyed(docs).select("row_key", "text").join(
        sets.join(wanted, "set_key").select("set_key", "row_key"), "row_key")
        .dropDuplicates(["set_key"]).select("set_key", "text"), "candidate-texts")
    nearest = pairs.select("a", "b", "votes", F.explode(F.array("a", "b")).alias("_n")).groupBy(
        "_n").agg(F.max(F.struct("votes", "a", "b")).alias("_p")).select("_p.*").distinct()
    links = stored(confirmed(nearest, texts, width, percent), "links")
    groups = components(links)

    def label(name):
        return groups.select(F.col("node").alias(name), F.col("label").alias(f"_{name}"))

    apart = (pairs.join(nearest, ["a", "b"], "left_anti").join(label("a"), "a", "left")
             .join(label("b"), "b", "left")
             .where(F.coalesce("_a", "a") != F.coalesce("_b", "b")))
    more = stored(confirmed(apart, texts, width, percent), "links")
    groups, unsettled = linked_by_centres(
        sets, merged(groups, more), links.unionByName(more), texts, width, percent)
    rare = sharing_rare_shingles(stored(unsettled, "unsettled-sets"), texts, width, percent)
    groups = merged(groups, stored(confirmed(alike(rare, sets, percent), texts, width, percent), "links"))
    named = sets.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", F.coalesce("label", "set_key").alias("label"), "doc_id", "row_key")
    least = named.groupBy("label").agg(F.min(F.struct("doc_id", "row_key")).alias("_first"))
    of_set = named.select("set_key", "label").join(least, "label").select(
        "set_key", F.col("_first.doc_id").alias("component_id"),
        F.col("_first.row_key").alias("component_key"))
    return rows.join(of_set, "set_key", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"),
        F.coalesce("component_key", "row_key").alias("component_key")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, that of the least doc_id.

    Of equal rows one stays; different documents without words all stay.
    """
    firsts = near_duplicate_groups(docs, **options).select(
        F.col("component_key").alias("_row_key")).distinct()
    key = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return (docs.withColumn("_row_key", key).join(firsts, "_row_key")
            .dropDuplicates(["_row_key"]).drop("_row_key"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words."""
    return near_duplicate_groups(documents(spark, tables_dir), width=2).drop("row_key", "component_key")
