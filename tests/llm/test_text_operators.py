"""Text operators against brute-force versions, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shelfwise.llm import (common, components, mixing, near_duplicates, packing, quality, repeated_passages,
                           token_files, tokens, warc)
from shelfwise.session import fresh_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeinorst", k=pick.randint(2, 9)))
                    for _ in range(words))


def frame(spark, rows):
    """Documents with an extra column that clashes with an operator's own names."""
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in rows]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    shared, long = prose(1, 120), prose(2, 9000)
    base = prose(3, 200)
    return [
        (0, base, "a"), (1, base, "a"), (2, base + " one more", "b"), (3, None, None),
        (4, "", "b"), (5, "word", "c"), (6, "Word", "c"), (7, prose(4, 80) + " " + shared, "a"),
        (8, shared + " " + prose(5, 90), None), (9, long, "b"), (9, long, "b"),
        (10, "é" * 450 + prose(6, 50), "c"), (11, "x" * 1200, "c"), (12, " \n\t ", "a"),
        (13, "Über  zwei   Leerzeichen \n und\x1c mehr, x.,", "b"), (None, prose(7, 60), "a"),
    ]


def test_repeated_passages_match_a_search_for_every_window(spark, odd_rows):
    texts = [(i, (t or "").encode()) for i, t, _ in odd_rows]
    size = repeated_passages.PASSAGE
    seen = Counter(t[k:k + size] for _, t in texts for k in range(len(t) - size + 1))
    expected = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - size + 1):
            if seen[text[k:k + size]] > 1:
                gone[k:k + size] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((doc_id, len(text), int(gone.sum()), runs,
                         hashlib.sha256(kept).hexdigest()))
    docs = frame(spark, odd_rows)
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    got = repeated_passages.without_repeats(docs).select(*columns).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_common_anchors_give_the_same_borders(spark, odd_rows, monkeypatch):
    docs = frame(spark, odd_rows)
    columns = ("doc_id", "n_removed", "kept_sha256")
    few = repeated_passages.without_repeats(docs).select(*columns).collect()
    monkeypatch.setattr(repeated_passages, "STRETCHES_PER_TASK", 1)
    many = repeated_passages.without_repeats(docs).select(*columns).collect()
    assert Counter(few) == Counter(many)


def test_the_pipeline_cuts_shared_passages_of_51_words(spark):
    shared, short = (" ".join(prose(seed, n).split()) for seed, n in ((20, 51), (21, 50)))
    assert len(shared) < repeated_passages.PASSAGE
    around = [prose(seed, 30) for seed in range(22, 28)]
    rows = [(1, f"{around[0]} {shared} {around[1]}", "a"),
            (2, f"{around[2]} {shared.replace(' ', chr(10), 3)} {around[3]} {short}", "a"),
            (3, f"{short} {around[4]}", "a"), (4, "x" * 500 + " " + around[5], "a"),
            (5, "x" * 500, "a"), (6, "", "a"), (7, None, "a")]
    left = corpus_pipeline.cut_repeated_passages(spark, frame(spark, rows), "")
    assert {r.doc_id: (r.text or "").split() for r in left.collect()} == {
        1: f"{around[0]} {around[1]}".split(), 2: f"{around[2]} {around[3]} {short}".split(),
        3: f"{short} {around[4]}".split(), 4: around[5].split(), 5: [], 6: [], 7: []}


def shingles(text, width):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[k:k + width]) for k in range(len(found) - width + 1)}


def test_crowded_regions_can_be_split_over_tasks(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(near_duplicates, "stored", lambda df, purpose: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or df)
    sets = spark.createDataFrame([(bytes([k]) * 16, bytes(128)) for k in range(9)], "set_key binary, signature binary")
    regions = near_duplicates.crowded_regions(sets)
    assert regions.count() == 9 * near_duplicates.TREES
    # A side that is only grouped by region would hold each region in one task.
    assert "RebalancePartitions" in plans[0]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_match_all_pairs(spark, odd_rows, width):
    sets = [shingles(t, width) for _, t, _ in odd_rows]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    expected = []
    for (doc_id, _, _), words, mine in zip(odd_rows, sets, group):
        ids = [i for (i, _, _), g in zip(odd_rows, group) if g == mine]
        expected.append((doc_id, len(words), min((i for i in ids if i is not None), default=None)))
    got = near_duplicates.near_duplicate_groups(frame(spark, odd_rows), width).select(
        "doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_an_original_keeps_thousands_of_copies_that_differ_from_each_other(spark):
    """Each copy has 20 other words of 400, so two copies share less than 80 %."""
    original = [f"w{k}" for k in range(400)]
    rows = [(0, " ".join(original), "a")]
    for copy in range(1, 5001):
        edited, pick = original.copy(), random.Random(copy)
        for nth in range(20):
            edited[20 * nth + pick.randrange(2, 18)] = f"c{copy}x{nth}"
        rows.append((copy, " ".join(edited), "a"))
    first, second = (shingles(rows[k][1], 2) for k in (1, 2))
    assert 100 * len(first & second) < 80 * len(first | second)
    got = near_duplicates.near_duplicate_groups(frame(spark, rows), width=2)
    assert got.where("component_id != 0 OR kept != (doc_id = 0)").isEmpty()


def test_similar_pairs_among_many_pages_of_one_template_are_linked(spark):
    """All pages share 70 %; every tenth has a partner with which it shares over 80 %."""
    template = [f"t{k}" for k in range(330)]
    rows = []
    for page in range(2000):
        own = [f"p{page}x{k}" for k in range(70)]
        if page % 10 == 1:
            own[:35] = [f"p{page - 1}x{k}" for k in range(35)]
        rows.append((page, " ".join(template + own), "a"))
    first, second, third = (shingles(rows[k][1], 2) for k in (0, 1, 2))
    assert 100 * len(first & second) >= 80 * len(first | second)
    assert 100 * len(first & third) < 80 * len(first | third)
    got = near_duplicates.near_duplicate_groups(frame(spark, rows), width=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == {
        page: page - (page % 10 == 1) for page in range(2000)}


def test_rare_shingles_bring_all_similar_sets_of_different_groups_together(spark):
    pick = random.Random(5)
    bases = [prose(n, 60).split() for n in range(3)]
    texts = []
    for n in range(150):
        words = pick.choice(bases).copy()
        for _ in range(pick.randint(0, 9)):
            words[pick.randrange(len(words))] = f"edit{pick.randrange(40)}"
        texts.append(" ".join(words[:pick.randint(45, 60)]))
    texts = sorted(set(texts))
    keys = [f"{pick.randrange(10 ** 9):016}".encode() for _ in texts]
    labels = [pick.choice([b"a", b"a", b"b", b"c"]) for _ in texts]
    sets = [shingles(t, 2) for t in texts]
    similar = {tuple(sorted((keys[a], keys[b]))) for a in range(len(sets)) for b in range(a)
               if labels[a] != labels[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = near_duplicates.sharing_rare_shingles(
        spark.createDataFrame(list(zip(keys, labels)), "set_key binary, label binary"),
        spark.createDataFrame(list(zip(keys, texts)), "set_key binary, text string"), 2, 80)
    assert similar and similar <= {(bytes(r.a), bytes(r.b)) for r in found.collect()}


def test_like_documents_follow_one_link_each_and_few_between_groups(spark, monkeypatch):
    followed = []

    def counted(links):
        followed.append(links.distinct().count())
        return components.components(links)

    monkeypatch.setattr(near_duplicates, "components", counted)
    text = [f"w{k}" for k in range(300)]
    rows = [(n, " ".join([*text, f"end{n}"]), "a") for n in range(2000)]
    got = near_duplicates.near_duplicate_groups(frame(spark, rows), width=2)
    assert got.where("component_id != 0").isEmpty()
    assert followed[0] < len(rows)
    assert sum(followed[1:]) < len(rows) // 20


def test_one_document_of_each_group_stays(spark, odd_rows):
    left = near_duplicates.one_of_each_group(frame(spark, odd_rows), width=2)
    ids = sorted((r.doc_id for r in left.collect()), key=lambda i: (i is None, i))
    assert ids == [0, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, None]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_tokenizers_own_ids(name):
    from tokenizers import Tokenizer
    path = tokens.tokenizer_file(name)
    plain = Tokenizer.from_file(path)
    texts = ["", " ", "a", "It's  two   gaps \n\n and a\ttab", "Don't, stop. Now.,", "é é.",
             "a\x02b \x02 c\x1c d", prose(8, 300), "x " + "y" * 300 + " z", "\n lead", "5. 6, 7.,"]
    for _ in range(2):
        got = tokens.WordCachedEncoder(path).encode(texts)
        want = [np.array(e.ids, tokens.ID_TYPE).tobytes()
                for e in plain.encode_batch(texts, add_special_tokens=False)]
        assert got == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_only_new_words_reach_the_tokenizer(name, monkeypatch):
    sent = []

    def counted(tokenizer, texts, encode=tokens._ids):
        sent.append(sum(map(len, texts)))
        return encode(tokenizer, texts)

    monkeypatch.setattr(tokens, "_ids", counted)
    encoder = tokens.WordCachedEncoder(tokens.tokenizer_file(name))
    # Words made up for the test; line breaks and full stops must not make them new.
    text = "Zuheit fällt ab.\nZuheit fällt ab, fällt\nab. "
    first = encoder.encode([text * 50])
    assert sum(sent) < 3 * len(text)
    sent.clear()
    assert encoder.encode([text * 50]) == first and not sent


def test_token_files_round_trip(spark, odd_rows):
    from tokenizers import Tokenizer
    path, name = fresh_work_dir(spark, "tokens"), tokens.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(frame(spark, odd_rows), path, name, 1)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids) and len(got) == len(odd_rows)
    plain = Tokenizer.from_file(name)
    want = Counter((i, *plain.encode(t or "", add_special_tokens=False).ids, 1)
                   for i, t, _ in odd_rows)
    assert Counter((r.doc_id, *r.token_ids) for r in got) == want
    ends = [r.start + r.n_tokens for r in got]
    assert [r.start for r in got] == [0, *ends[:-1]]


def test_token_checksums_cover_the_ids_bytes(spark):
    rows = spark.createDataFrame([(1, [1, 70000]), (2, [])], "doc_id long, token_ids array<int>")
    got = {r.doc_id: r.ids_crc32 for r in token_files.with_ids_crc32(rows).collect()}
    assert got == {1: zlib.crc32(np.array([1, 70000], "<u4").tobytes()), 2: 0}


def test_packing_places_every_token_once(spark, odd_rows):
    name = tokens.tokenizer_file("byte_bpe_50k.json")
    docs = frame(spark, odd_rows)
    pieces = packing.pack(docs, name).collect()
    sequences = {}
    for p in pieces:
        assert len(p.token_ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        ends = [a + n for a, n in parts]
        assert [a for a, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] <= packing.SEQUENCE_TOKENS
    want = sum(len(x) // 4 + 1 for x in tokens.WordCachedEncoder(name).encode(
        [t or "" for _, t, _ in odd_rows]))
    assert sum(p.length for p in pieces) == want


def test_packing_plan_uses_every_tail_and_wastes_little():
    pick = np.random.default_rng(3)
    lengths, counts = np.unique(pick.integers(1, packing.ROOM, 5000), return_counts=True)
    runs = packing.plan_tails(dict(zip(lengths.tolist(), counts.tolist())))
    filled = {}
    for length, count in zip(lengths.tolist(), counts.tolist()):
        for rank in range(count):
            first, sequence, each, position = runs[length][
                np.searchsorted(runs[length][:, 0], rank, side="right") - 1]
            at = sequence + (rank - first) // each
            filled[at] = filled.get(at, 0) + length
    assert max(filled.values()) <= packing.ROOM
    assert len(filled) <= 1.02 * (lengths @ counts) / packing.ROOM + 1


def test_mix_meets_targets_and_never_exceeds_two_copies(spark):
    rows = [(i, prose(i, 5 + i % 40), "abcd"[i % 4] if i % 9 else None) for i in range(3000)]
    mixed = mixing.mix(frame(spark, rows)).collect()
    again = {r.doc_id: r.repeats for r in mixing.mix(frame(spark, rows)).collect()}
    assert again == {r.doc_id: r.repeats for r in mixed}
    total = sum(r.size for r in mixed)
    targets = {r.source: (r.target, r.source_size) for r in mixed}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1
    for source, (target, size) in targets.items():
        taken = sum(r.size * r.repeats for r in mixed if r.source == source)
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 45
    assert {r.repeats for r in mixed} <= {0, 1, 2}


def test_excess_targets_go_to_the_others_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)],
                                  "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a (weight 3) stops at 20; b and c share 1480 as 1 to 2, c stops at 980.
    assert got == {"a": 20.0, "b": pytest.approx(500.0), "c": 980.0, None: 0.0}


def test_quality_is_learned_from_other_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = quality.document_quality(spark, folder).join(labels, "doc_id").where(
        "held_out AND quality IS NOT NULL").collect()
    good = [r for r in scored if r.quality == 1]
    poor = [r for r in scored if r.quality == 0]
    assert sum(r.predicted for r in good) >= 0.99 * len(good)
    assert sum(r.predicted for r in poor) <= 0.1 * len(poor)


def test_marginals_match_all_labelings():
    evidence, together = np.array([0.7, -1.2, 2.0, 0.4]), 0.8
    total, good = 0.0, np.zeros(4)
    for labels in np.ndindex(2, 2, 2, 2):
        y = np.array(labels)
        weight = np.exp(evidence @ y + together * (y[1:] == y[:-1]).sum())
        total += weight
        good += weight * y
    # A second text of one line checks that texts don't influence each other.
    got, _ = quality.marginals(np.append(evidence, 0.0), np.array([4, 1]), together)
    assert np.allclose(got, np.append(good / total, 0.5))


def test_unlabelled_and_empty_documents_get_a_score(spark, odd_rows):
    docs = frame(spark, odd_rows)
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train(docs, none)).collect()
    assert [round(r.score, 6) for r in scored] == [0.5] * len(odd_rows)


def test_archives_round_trip_with_revisits_and_segments(spark):
    large, small = prose(1, 60000), "<p>short</p>"
    pages = [(1, "http://a/ä b", large), (5, "http://b", large), (3, None, small),
             (4, "u\r\nX: y", small), (6, "http://c", None), (7, "http://d", "\r\n\r\nWARC/1.1 é"),
             (5, "http://b", large)]
    path = fresh_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).collect()
    kinds = Counter((r.page_id, r.record_type) for r in got)
    assert kinds == Counter({(5, "response"): 1, (5, "revisit"): 1, (1, "revisit"): 1,
                             (3, "response"): 1, (4, "response"): 1, (6, "response"): 1,
                             (7, "response"): 1})
    texts = dict((i, (h or "").encode()) for i, _, h in pages)
    assert all(bytes(r.payload) == texts[r.page_id] for r in got if r.record_type == "response")


def test_missing_segments_are_reported():
    block = warc.HTTP_HEAD + warc.chunked(b"x" * 200_000)
    assert warc.http_payload(block) == b"x" * 200_000
    with pytest.raises(ValueError):
        warc.http_payload(block[:100_000])


def test_suffixes_are_ordered_by_group_then_bytes():
    pick = np.random.default_rng(8)
    base = pick.integers(97, 99, 900).astype(np.uint8)
    data = np.concatenate([base, base[100:800], base, np.full(900, 97, np.uint8)])
    place = pick.integers(0, len(data) - repeated_passages.PASSAGE, 700)
    group = pick.integers(0, 5, len(place))
    order = repeated_passages.suffix_order(data, place, group)
    keys = [(g, data[p:p + repeated_passages.PASSAGE].tobytes()) for g, p in zip(group, place)]
    assert [keys[k] for k in order] == sorted(keys)
    assert not len(repeated_passages.suffix_order(data, place[:0], group[:0]))


def test_a_stored_result_outlives_the_tables_behind_it(spark):
    """Only the outermost result stays, and it can still be read."""
    behind = []

    @common.stored_result("inner")
    def doubled(df):
        behind.append(common.stored(df, "passing"))
        return behind[0].selectExpr("id * 2 AS id")

    @common.stored_result("outer")
    def shifted(df):
        behind.append(doubled(df))
        return behind[1].selectExpr("id + 1 AS id")

    result = shifted(spark.range(5))
    assert sorted(r.id for r in result.collect()) == [1, 3, 5, 7, 9]
    for table in behind:
        folder = os.path.dirname(table.inputFiles()[0]).removeprefix("file://")
        assert not os.path.exists(folder)


def test_arrow_gives_memory_back_after_the_last_batch(monkeypatch):
    """Later steps run in the same processes and would find it taken."""
    calls = []
    monkeypatch.setattr(common.pa, "default_memory_pool",
                        lambda: SimpleNamespace(release_unused=lambda: calls.append(True)))
    batch = pa.RecordBatch.from_pydict({"text": ["some words"] * 3})
    parts = common.slices(iter([batch]), "text", limit=10)
    assert [part.num_rows for part in parts] == [1, 1, 1] and calls == [True]
