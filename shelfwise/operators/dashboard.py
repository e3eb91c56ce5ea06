"""The dashboard: the seven fixed reports over one catalog, run together.

``dashboard_reports`` returns each report as its own lazy DataFrame, keyed by
report name, so a caller can show, save or test them one by one.
``report_rows`` stacks them into one long table (report name, position of
the row in its report, the row as JSON) so the whole dashboard can be handed
back, written or compared as a single result.  Nothing is collected: the
stacked table is a union of seven distributed plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import reports as R
from shelfwise.sources.tables import Catalog

# Report names in the order the dashboard shows them.
REPORT_NAMES = [
    "review_highlights", "better_selling_similar", "daily_rating", "top_sellers_by_group",
    "top_titles_by_helpfulness", "top_categories_id_match", "top_reviewers_by_group",
]

# What ranks the rows inside each report, first to last, all ascending.
REPORT_ORDER = {
    "review_highlights": ["section = 'lowest_rated'",
                          "IF(section = 'most_helpful', -helpful, rating)",
                          "customer_id", "review_date"],
    "better_selling_similar": ["salesrank", "id"],
    "daily_rating": ["review_date"],
    "top_sellers_by_group": ["product_group", "salesrank", "title"],
    "top_titles_by_helpfulness": ["-avg_helpful", "title"],
    "top_categories_id_match": ["-avg_helpful", "name"],
    "top_reviewers_by_group": ["product_group", "-review_count", "customer_id"],
}


# JSON rows keep NULL fields, so every row of a report has the same keys.
KEEP_NULLS = {"ignoreNullFields": "false"}


def dashboard_reports(catalog: Catalog, product_id: int = 2) -> dict[str, DataFrame]:
    """Report name -> report DataFrame, with the dashboard's fixed limits."""
    return {
        "review_highlights": R.review_highlights(catalog.review, product_id, 5),
        "better_selling_similar": R.better_selling_similar(catalog.product, catalog.similar,
                                                           product_id),
        "daily_rating": R.daily_rating(catalog.product, catalog.review, product_id),
        "top_sellers_by_group": R.top_sellers_by_group(catalog.product, 10),
        "top_titles_by_helpfulness": R.top_titles_by_helpfulness(catalog.product,
                                                                 catalog.review, 10),
        "top_categories_id_match": R.top_categories_id_match(catalog.category, catalog.review, 5),
        "top_reviewers_by_group": R.top_reviewers_by_group(catalog.product, catalog.review, 10),
    }


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as (report, row_no, row_json), one row per report row.

    ``row_no`` numbers the rows of each report from its best entry down.  Six of the
    reports are bounded by their limit (k rows, or k per group); the daily
    rating has one row per review day of one product.  The numbering window
    is per report, so each report's rows are ordered in their own task.
    """
    parts = []
    for name in REPORT_NAMES:
        df = reports[name]
        keys = [F.expr(c).alias(f"_k{i}") for i, c in enumerate(REPORT_ORDER[name])]
        order = [F.col(f"_k{i}").asc_nulls_last() for i in range(len(keys))] + ["row_json"]
        parts.append(df.select(F.lit(name).alias("report"),
                               F.to_json(F.struct(*df.columns), KEEP_NULLS).alias("row_json"), *keys)
                     .withColumn("row_no", F.row_number().over(
                         Window.partitionBy("report").orderBy(*order)))
                     .select("report", "row_no", "row_json"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
