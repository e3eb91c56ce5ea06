"""Framing and field extraction for raw product dumps.

Input is a line table ``(source, line_no, line)``: one row per line of a
dump file, ``line`` being its bytes (binary or string) without the newline.
A record opens at a line that starts with ``Id:`` after stripping ASCII
white space and runs to the line before the next opening line of the same
file.  Inside a record the first matching rule classifies a stripped line:

1. starts with ``similar`` -- similar-product codes (tokens after the second);
2. second token ``cutomer:`` and no colon in the first -- a review line
   (the misspelling is the dump format's own);
3. starts with ``|`` -- one root-to-leaf category path, kept verbatim;
4. contains a colon -- a generic ``key: value`` attribute, last repeat wins.

Every line is classified on its own and learns its record through a chunked
running maximum (``ordered_scan``), so no file is ever read by one task.
Per-record results are aggregations keyed by ``(source, record line)``.
Invalid UTF-8 bytes are dropped from every extracted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import ascii_tokens, strict_int, strip_ascii, ymd_date
from shelfwise.operators.ordered_scan import running_max

REVIEW_MARK = "cutomer:"
STATS_KEY = "reviews"
# Attribute keys with columns of their own in a nested record.
NAMED_ATTRIBUTES = {"ASIN": "asin", "title": "title", "group": "product_group",
                    "salesrank": "salesrank", STATS_KEY: "review_stats"}

RECORD_KEY = ["source", "record_line_no"]


def _drop_invalid(value: F.Column, valid: F.Column) -> F.Column:
    return F.when(valid, value).otherwise(F.regexp_replace(value, "\\x{FFFD}", ""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify every line and tag it with its record.

    Output columns: source, line_no, record_line_no (opening line of the
    record, NULL before a file's first record), record_id, kind (one of
    ``open``, ``similar``, ``review``, ``path``, ``attribute``, ``other``),
    stripped (the stripped text, invalid bytes dropped), tokens (white-space
    tokens of the stripped text), attr_key and attr_value.
    """
    raw = F.col("line").cast("string")
    base = lines.select(
        "source", "line_no",
        F.is_valid_utf8(raw).alias("_valid"),
        strip_ascii(F.make_valid_utf8(raw)).alias("_s"))
    s = F.col("_s")
    valid = F.col("_valid")
    toks = ascii_tokens(s)
    first, second = F.get(toks, 0), F.get(toks, 1)
    is_open = s.startswith("Id:")
    is_review = (second == F.lit(REVIEW_MARK)) & ~first.contains(":")
    kind = (F.when(is_open, "open")
            .when(s.startswith("similar"), "similar")
            .when(is_review, "review")
            .when(s.startswith("|"), "path")
            .when(s.contains(":"), "attribute")
            .otherwise("other"))
    key = F.substring_index(s, ":", 1)
    after = F.expr("substr(_s, instr(_s, ':') + 1)")
    classified = base.select(
        "source", "line_no", kind.alias("kind"),
        _drop_invalid(s, valid).alias("stripped"),
        F.transform(toks, lambda t: _drop_invalid(t, valid)).alias("tokens"),
        F.when(kind.isin("attribute", "open"), _drop_invalid(key, valid)).alias("attr_key"),
        F.when(kind.isin("attribute", "open"),
               _drop_invalid(strip_ascii(after), valid)).alias("attr_value"))
    opening = F.when(F.col("kind") == "open",
                     F.struct(F.col("line_no").alias("n"), F.col("attr_value").alias("id")))
    tagged = running_max(classified, ["source"], "line_no", opening, "_rec")
    return (tagged.withColumn("record_line_no", F.col("_rec.n"))
            .withColumn("record_id", F.col("_rec.id")).drop("_rec"))


def _in_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("record_line_no").isNotNull())


# -------------------------------------------------------------------- framing

def frame_records(classified: DataFrame) -> DataFrame:
    """One row per record: source, line_no and id of its opening line, and
    n_lines, the record's line count including blank lines."""
    return (_in_records(classified)
            .groupBy(*RECORD_KEY, "record_id").agg(F.count(F.lit(1)).alias("n_lines"))
            .select("source", F.col("record_line_no").alias("line_no"),
                    F.col("record_id").alias("id"), "n_lines"))


# ------------------------------------------------------------------ extraction

def extract_attributes(classified: DataFrame) -> DataFrame:
    """Generic attributes per record, the later line winning a repeated key."""
    attrs = _in_records(classified).where(F.col("kind") == "attribute")
    return (attrs.groupBy(*RECORD_KEY, "attr_key")
            .agg(F.max_by("attr_value", "line_no").alias("attr_value"))
            .select("source", F.col("record_line_no").alias("line_no"), "attr_key", "attr_value"))


def extract_similar(classified: DataFrame) -> DataFrame:
    """One row per code on each record's last ``similar`` line, 1-based."""
    last = (_in_records(classified).where(F.col("kind") == "similar")
            .groupBy(*RECORD_KEY, "record_id")
            .agg(F.max(F.struct("line_no", "tokens")).alias("_last")))
    codes = F.slice(F.col("_last.tokens"), 3, 1 << 30)
    return (last.select("source", F.col("record_line_no").alias("line_no"),
                        F.col("record_id").alias("id"), F.posexplode(codes).alias("_pos", "similar_asin"))
            .select("source", "line_no", "id", (F.col("_pos") + 1).cast("int").alias("position"),
                    "similar_asin"))


def _review_fields(tokens: F.Column) -> list[F.Column]:
    return [F.get(tokens, 0).alias("review_date"), F.get(tokens, 2).alias("customer_id"),
            strict_int(F.get(tokens, 4)).alias("rating"),
            strict_int(F.get(tokens, 6)).alias("votes"),
            strict_int(F.get(tokens, 8)).alias("helpful")]


def extract_reviews(classified: DataFrame) -> DataFrame:
    """Every review line as typed fields; malformed numbers become NULL."""
    reviews = _in_records(classified).where(F.col("kind") == "review")
    return reviews.select("source", "line_no", F.col("record_id").alias("id"),
                          *_review_fields(F.col("tokens")))


def extract_category_paths(classified: DataFrame) -> DataFrame:
    """Every category path line of every record, verbatim after stripping."""
    paths = _in_records(classified).where(F.col("kind") == "path")
    return paths.select("source", "line_no", F.col("record_id").alias("id"),
                        F.col("stripped").alias("path"))


def extract_review_stats(classified: DataFrame) -> DataFrame:
    """The ``reviews:`` summary of each record as one opaque string."""
    records = frame_records(classified).drop("n_lines")
    stats = (extract_attributes(classified).where(F.col("attr_key") == STATS_KEY)
             .select("source", "line_no", F.col("attr_value").alias("review_stats")))
    return records.join(stats, ["source", "line_no"], "left")


# ------------------------------------------------------------------- checking

def check_review_lines(classified: DataFrame) -> DataFrame:
    """Review lines that fail a domain rule, with the first failing reason."""
    reviews = _in_records(classified).where(F.col("kind") == "review")
    t = F.col("tokens")

    def bad_int(i: int) -> F.Column:
        return strict_int(F.get(t, i)).isNull()

    reason = (F.when(F.size(t) < 9, "too_few_tokens")
              .when(bad_int(4), "bad_rating")
              .when(bad_int(6), "bad_votes")
              .when(bad_int(8), "bad_helpful")
              .when(ymd_date(F.get(t, 0)).isNull(), "bad_date"))
    return (reviews.select("source", "line_no", F.col("record_id").alias("id"),
                           reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


STATS_PATTERN = r"^total:\s*([0-9]+)\s+downloaded:\s*([0-9]+)\s+avg rating:\s*([0-9]+(\.[0-9]+)?)$"


def check_review_stats(classified: DataFrame) -> DataFrame:
    """Records whose ``reviews:`` summary disagrees with their review lines.

    The stated downloaded count must equal the number of review lines, and
    when there are lines the stated average must equal their mean rating
    rounded half up to one decimal (computed exactly from integer sums).
    """
    stats = extract_review_stats(classified).where(
        F.col("review_stats").rlike(STATS_PATTERN))
    parsed = stats.select(
        "source", "line_no", "id",
        F.regexp_extract("review_stats", STATS_PATTERN, 1).try_cast("bigint").alias("total"),
        F.regexp_extract("review_stats", STATS_PATTERN, 2).try_cast("bigint").alias("downloaded"),
        F.regexp_extract("review_stats", STATS_PATTERN, 3).try_cast("double").alias("stated_avg"))
    per_record = (_in_records(classified).where(F.col("kind") == "review")
                  .select("source", F.col("record_line_no").alias("line_no"),
                          strict_int(F.get("tokens", 4)).alias("rating"))
                  .groupBy("source", "line_no")
                  .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("rating").alias("_s"),
                       F.count("rating").alias("_c")))
    joined = parsed.join(per_record, ["source", "line_no"], "left").select(
        "source", "line_no", "id", "total", "downloaded", "stated_avg",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "_s", "_c")
    avg_lines = F.when(F.col("_c") > 0, F.col("_s").cast("double") / F.col("_c"))
    tenths = F.floor((F.col("_s") * 20 + F.col("_c")) / (F.col("_c") * 2))
    rounded = F.when(F.col("_c") > 0, tenths.cast("double") / 10.0)
    differs = (F.col("downloaded") != F.col("n_lines")) | (
        (F.col("n_lines") > 0) & ~F.col("stated_avg").eqNullSafe(rounded))
    return joined.where(differs).select(
        "source", "line_no", "id", "total", "downloaded", "stated_avg",
        F.col("n_lines").cast("bigint").alias("n_lines"), avg_lines.alias("avg_lines"))


# ---------------------------------------------------------------- nested form

REVIEW_STRUCT = ("struct<review_date:string,customer_id:string,rating:int,"
                 "votes:int,helpful:int>")


def nested_records(classified: DataFrame) -> DataFrame:
    """One nested row per record, all parts gathered in a single aggregation.

    Columns: source, line_no, id, asin, title, product_group, salesrank,
    similar_items, categories, reviews, review_stats, extra.  Lists keep
    line order; absent lists are NULL; ``extra`` holds attributes without a
    column of their own (NULL when there are none).
    """
    rows = _in_records(classified)
    kind = F.col("kind")
    review = F.struct(*_review_fields(F.col("tokens")))
    agg = rows.groupBy(*RECORD_KEY, "record_id").agg(
        F.max(F.when(kind == "similar", F.struct("line_no", "tokens"))).alias("_similar"),
        F.collect_list(F.when(kind == "path", F.struct("line_no", "stripped"))).alias("_paths"),
        F.collect_list(F.when(kind == "review", F.struct(F.col("line_no"), review.alias("r"))))
        .alias("_reviews"),
        F.collect_list(F.when(kind == "attribute", F.struct("attr_key", "line_no", "attr_value")))
        .alias("_attrs"))
    # Last repeat of a key wins: sort by (key, line) and keep each key's last entry.
    attrs = F.array_sort("_attrs")
    last_per_key = F.filter(attrs, lambda x, i: (i == F.size(attrs) - 1)
                            | (F.get(attrs, i + 1)["attr_key"] != x["attr_key"]))
    attr_map = F.map_from_entries(F.transform(
        last_per_key, lambda x: F.struct(x["attr_key"], x["attr_value"])))
    named = F.array(*[F.lit(k) for k in NAMED_ATTRIBUTES])
    out = agg.select(
        "source", F.col("record_line_no").alias("line_no"), F.col("record_id").alias("id"),
        attr_map.alias("_map"),
        F.when(F.col("_similar").isNotNull(),
               F.slice(F.col("_similar.tokens"), 3, 1 << 30)).alias("similar_items"),
        F.when(F.size("_paths") > 0, F.transform(F.array_sort("_paths"), lambda x: x["stripped"]))
        .alias("categories"),
        F.when(F.size("_reviews") > 0, F.transform(F.array_sort("_reviews"), lambda x: x["r"]))
        .alias("reviews"))
    extra = F.map_filter("_map", lambda k, v: ~F.array_contains(named, k))
    return out.select(
        "source", "line_no", "id",
        *[F.try_element_at("_map", F.lit(k)).alias(c) for k, c in NAMED_ATTRIBUTES.items()
          if c != "review_stats"],
        "similar_items", "categories", "reviews",
        F.try_element_at("_map", F.lit(STATS_KEY)).alias("review_stats"),
        F.when(F.cardinality(extra) > 0, extra).alias("extra"))
