"""Cleaning documents line by line before judging them as a whole.

Every line is held against rules for punctuation, navigation and boilerplate, and
lines that fail are taken out.  A document that loses too much of its text that way
is rejected, and so is one that is very short or mostly repeats itself.  Everything
is a column expression over one row, so no document leaves its task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import documents, text_of

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
STOPS = ".,;:!?…。、，？！"

LEAST_WORDS = 20
WINDOW = 8
MOST_REPEATED_PERCENT = 30
LEAST_TEXT_LEFT = 0.5

# A line of prose has a stop within so many words, and capitals or symbols only here and there.
PROSE_WORDS = 12
MOST_SYMBOLS = 0.1
SHOUTED_WORDS = 5
# Menus and breadcrumbs: short entries between separators.
SEPARATOR = r"\s(?:[|»›>·•/]|::|->)\s"
ENTRY_WORDS = 4
# Phrases that web sites print around their texts.
BOILERPLATE = (
    "all rights reserved", "terms of service", "terms of use", "privacy policy", "cookie policy",
    "we use cookies", "accept cookies", "enable javascript", "javascript is disabled",
    "subscribe to our newsletter", "sign up for our newsletter", "log in to comment",
    "share on facebook", "share on twitter", "follow us on", "skip to content", "back to top",
    "click here to", "lorem ipsum", "alle rechte vorbehalten", "tous droits réservés",
    "todos los derechos reservados",
)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that the list holds twice or more.

    Runs are compared by 64-bit hashes of their words' hashes.  Sorted by hash, equal
    runs are neighbours; each then covers the words up to the next repeated run, its
    own length at most.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    last = F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))
    runs = _bound(hashes, lambda each: F.transform(F.slice(each, F.lit(1), last), lambda first, at: (
        F.xxhash64(first, *(F.get(each, at + k) for k in range(1, WINDOW))))))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - start, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts_of_repeated(ordered: Column) -> Column:
        def same(k: Column, run: Column) -> Column:
            return F.coalesce(F.get(ordered, k)["run"] == run["run"], F.lit(False))
        found = F.filter(ordered, lambda run, k: same(k - 1, run) | same(k + 1, run))
        return F.sort_array(F.transform(found, lambda run: run["at"]))

    def in_order(all_runs: Column) -> Column:
        return F.sort_array(F.transform(all_runs, lambda run, at: F.struct(
            run.alias("run"), at.alias("at"))))

    return _bound(runs, lambda all_runs: F.when(
        F.size(F.array_distinct(all_runs)) == F.size(all_runs), 0).otherwise(
        _bound(in_order(all_runs), lambda ordered: _bound(starts_of_repeated(ordered), covered))))


def good_lines(text: Column) -> Column:
    """The lines of a text that pass every rule; a line without words does.

    Rules for rare things are tried on the whole text first.
    """
    has_symbols = _count(text, SYMBOLS) > 0
    has_phrases = _bound(F.lower(text), lambda lower: reduce(
        Column.__or__, [lower.contains(phrase) for phrase in BOILERPLATE]))

    def good(line: Column, symbols: Column, phrases: Column) -> Column:
        def by_words(n_words: Column) -> Column:
            shouted = (n_words >= SHOUTED_WORDS) & (line == F.upper(line)) & (line != F.lower(line))
            unpunctuated = (n_words >= PROSE_WORDS) & ~line.rlike(f"[{STOPS}]")
            menu = (F.regexp_count(line, F.lit(SEPARATOR)) * (ENTRY_WORDS + 1)
                    >= F.greatest(n_words, F.lit(3)))
            return shouted | unpunctuated | menu
        marked = symbols & (_count(line, SYMBOLS) > MOST_SYMBOLS * F.length(line))
        boilerplate = phrases & F.lower(line).rlike("|".join(BOILERPLATE))
        return ~(marked | boilerplate | _bound(F.regexp_count(line, F.lit(WORD)), by_words))

    return _bound(F.struct(has_symbols.alias("symbols"), has_phrases.alias("phrases")), lambda has: (
        F.filter(F.split(text, "\n", -1), lambda line: good(line, has["symbols"], has["phrases"]))))


def clean_lines(docs: DataFrame) -> DataFrame:
    """One row per document: its text without failed lines, and whether to keep it.

    Returns doc_id, text (the lines left), n_words, word_chars, n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words, base_failed and kept; all counts
    are those of the text as it came.  Null and empty texts have no words, fail and are
    not kept.  Repeated rows are judged each on its own, null ids stay null, and other
    columns of ``docs`` are ignored.
    """
    text = text_of(docs)
    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("_text"),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    filled = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD))
    left = F.array_join(good_lines(F.col("_text")), "\n")
    counted = parts.select(
        "doc_id", left.alias("text"), F.size("_words").cast("long").alias("n_words"),
        F.length(_without(F.col("_text"), SPACES)).cast("long").alias("word_chars"),
        _count(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        _bound(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
               ).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    enough = F.length(_without(F.col("text"), SPACES)) >= LEAST_TEXT_LEFT * F.col("word_chars")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every stored document."""
    return clean_lines(documents(spark, tables_dir)).drop("text")
