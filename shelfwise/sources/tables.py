"""Reading the catalog tables from a folder of Parquet files.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
The catalog's six relations keep their stored names:

=================  ============================================
``catalog_product``  title, id, asin, product_group, salesrank
``product_review``   rating, votes, review_date, helpful, product_id, customer_id
``similar_link``     similar_asin, product_id
``category_node``    id, name, parent_id
``product_category`` product_id, category_id
``reviewer``         id
=================  ============================================
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

PRODUCT = "catalog_product"
REVIEW = "product_review"
SIMILAR = "similar_link"
CATEGORY = "category_node"
PRODUCT_CATEGORY = "product_category"
CUSTOMER = "reviewer"
DUMP_LINES = "dump_lines"
RECORD_LINES = "record_lines"

STORED_NAMES = {
    "product": PRODUCT,
    "review": REVIEW,
    "similar": SIMILAR,
    "category": CATEGORY,
    "product_category": PRODUCT_CATEGORY,
    "customer": CUSTOMER,
}

# Names of the six tables when the load job builds and publishes them.
BUILT_NAMES = {
    "product": "product",
    "review": "review",
    "similar": "product_similar",
    "category": "category",
    "product_category": "product_category",
    "customer": "customer",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Catalog:
    """The six catalog relations and the names they are reported under."""

    product: DataFrame
    review: DataFrame
    similar: DataFrame
    category: DataFrame
    product_category: DataFrame
    customer: DataFrame
    names: dict = field(default_factory=lambda: dict(STORED_NAMES))

    def tables(self) -> dict[str, DataFrame]:
        """Reported table name -> DataFrame, parents before children."""
        return {
            self.names["product"]: self.product,
            self.names["customer"]: self.customer,
            self.names["category"]: self.category,
            self.names["similar"]: self.similar,
            self.names["review"]: self.review,
            self.names["product_category"]: self.product_category,
        }


def load_catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog(
        product=read_table(spark, tables_dir, PRODUCT),
        review=read_table(spark, tables_dir, REVIEW),
        similar=read_table(spark, tables_dir, SIMILAR),
        category=read_table(spark, tables_dir, CATEGORY),
        product_category=read_table(spark, tables_dir, PRODUCT_CATEGORY),
        customer=read_table(spark, tables_dir, CUSTOMER),
    )
