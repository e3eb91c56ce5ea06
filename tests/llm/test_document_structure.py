"""Line rules, periodic runs and tokenizer alignment against plain versions.

All texts here are made up for the tests.
"""

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import line_rules, periodic_runs, tokenizer_alignment
from shelfwise.llm.perfect_hash import PerfectHash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns with names that the operators use themselves.
SCHEMA = "doc_id long, text string, runs string, n_words string, node long, _text string, kept boolean"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return ". ".join(" ".join("".join(pick.choices("abcdeinorst", k=pick.randint(2, 9)))
                              for _ in range(8)) for _ in range(words // 8)) + "."


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1, "z", True) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    again = prose(1, 16)
    return [
        (0, prose(2, 160)), (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "so " * 5000),
        (6, f"{again} {prose(3, 80)}\n{again} {prose(4, 40)}\n{again}"), (7, prose(5, 40000)),
        (7, prose(5, 40000)), (None, prose(6, 40)), (8, "a  b   c\n\n d \r\n e\x1c f▁ g"),
        (9, "<|endoftext|> <s> Größe 東京都の天気 🙂🙂 naïve x　y"), (10, "▁" + prose(7, 40)),
        (11, ("ab " * 10 + "a ") * 3 + "c d e f g h " * 4), (12, "x" * 300_000), (13, " lead  and trail "),
    ]


def line_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(runs)
    covered = set(itertools.chain.from_iterable(
        range(k, k + 8) for k, run in enumerate(runs) if often[run] > 1))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_line_counts_match_a_plain_count(spark, odd_texts):
    rows = line_rules.clean_lines(frame(spark, odd_texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, rows.collect())) == Counter((i, *line_counts(t)) for i, t in odd_texts)


def test_failed_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    good = "\n".join(prose(seed, 24) for seed in range(4))
    bad = ["Home | Shop | News | About | Login", "We use cookies to improve this page, of course.",
           "BUY NOW AND SAVE A LOT OF MONEY!!", "one two three four five six seven eight nine ten more words",
           "so###  much$$$ noise*** here&&&"]
    rows = line_rules.clean_lines(frame(spark, [
        (1, good), (2, f"{bad[0]}\n{good}\n\n{bad[1]}\n{bad[2]}"), (3, "\n".join([*bad, prose(9, 8)])),
    ])).collect()
    kept = {r.doc_id: (r.text, r.kept) for r in rows}
    assert kept == {1: (good, True), 2: (f"{good}\n", True), 3: (prose(9, 8), False)}


def test_clean_documents_are_kept_and_poor_ones_rejected(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    judged = line_rules.judged_documents(spark, large_dir).join(labels, "doc_id")
    shares = dict(map(tuple, judged.where("NOT base_failed").selectExpr("quality", "int(kept) AS kept")
                      .groupBy("quality").avg("kept").collect()))
    assert shares[1] > 0.99 and shares[0] < 0.05


def plain_runs(words):
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at >= max(12 - period, period):
                periods.setdefault((at - period, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in periods.items())


def test_runs_match_a_comparison_at_every_distance():
    pick = random.Random(5)
    texts = [list("ab" * 50 + "a") * 2, list("a" * 99 + "b" + "a" * 99), list("a" * 10 + "b") * 9]
    for _ in range(1500):
        words = pick.choices(pick.choice(["a", "ab", "abc", "abcdefgh"]), k=pick.randint(0, 120))
        for _ in range(pick.randint(0, 3) if len(words) > 4 else 0):
            start, period = pick.randrange(len(words)), pick.randint(1, len(words) // 3)
            for k in range(start + period, pick.randint(start, len(words))):
                words[k] = words[k - period]
        texts.append(words)
    assert periodic_runs.runs_in([" ".join(t).encode() for t in texts]) == list(map(plain_runs, texts))


def test_runs_are_collapsed_to_their_first_period(spark, odd_texts):
    short = [(i, t) for i, t in odd_texts if len(t or "") < 30_000]
    expected = []
    for doc_id, text in short:
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((doc_id, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = periodic_runs.collapse_runs(frame(spark, short)).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in got) == Counter(expected)


def test_a_perfect_hash_numbers_its_keys_without_gaps():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 40, 50_000))
    index = PerfectHash(keys)
    assert np.array_equal(np.sort(index.numbers(keys)), np.arange(len(keys)))
    assert index.numbers(keys + (1 << 41)).max() < len(keys)
    assert len(PerfectHash(keys[:0]).numbers(keys)) == len(keys)


def plain_groups(text, a, b, a_names):
    """Groups of (A ids, B ids), or none if the tokens don't spell the text."""
    places = tokenizer_alignment._byte_characters()
    ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    spelled = ([bytes(places[c] for c in a_names[i]) for i in ids[0]],
               [tokenizer_alignment._piece_bytes(b.id_to_piece(i)) for i in ids[1]])
    if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
        return []
    ends = [list(itertools.accumulate(map(len, s))) for s in spelled]
    shared = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, e in zip(side, at) if low < e <= high] for side, at in zip(ids, ends))
            for low, high in zip([0, *shared], shared)]


def test_alignment_matches_whole_texts_compared_one_by_one(spark, odd_texts, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    names = {i: token for token, i in a.get_vocab().items()}
    texts = [(i, t) for i, t in odd_texts if len(t or "") < 30_000]
    groups = [plain_groups(t or "", a, b, names) for _, t in texts]
    links = [[pair for group in of for pair in itertools.product(*group)] for of in groups]
    count = Counter(itertools.chain.from_iterable(map(set, links)))
    highest = defaultdict(int)
    for (token, _), n in count.items():
        highest[token] = max(highest[token], n)
    expected = Counter(
        (i, sum(len(g[0]) for g in of), sum(len(g[1]) for g in of), len(of), len(linked),
         sum(count[p] == highest[p[0]] for p in linked), sum(count[p] for p in linked))
        for (i, _), of, linked in zip(texts, groups, links))
    docs = frame(spark, texts).repartition(5)
    whole = tokenizer_alignment.align(docs, *files)
    assert Counter(tuple(r)[:7] for r in whole.collect()) == expected
    # The same with counts passed on early, summed in two steps and looked up in several passes.
    monkeypatch.setattr(tokenizer_alignment, "PAIRS_HELD", 10)
    monkeypatch.setattr(tokenizer_alignment, "SUMMED_AT_ONCE", 2)
    monkeypatch.setattr(tokenizer_alignment, "PAIRS_LOOKED_UP", 200)
    assert Counter(tokenizer_alignment.align(docs, *files).collect()) == Counter(whole.collect())


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [(1, "x")]).where("doc_id = 2")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert line_rules.clean_lines(none).collect() == []
    assert periodic_runs.run_digests(periodic_runs.collapse_runs(none)).collect() == []
    assert tokenizer_alignment.align(none, *files).collect() == []
