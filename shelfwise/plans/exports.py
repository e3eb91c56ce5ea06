"""Export jobs over a folder of catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import product_documents as P
from shelfwise.session import lasting_dir
from shelfwise.sources.tables import load_catalog


def product_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON object per product to a new folder under ``out_dir`` and read them back."""
    path = f"{out_dir or lasting_dir(spark, 'product-documents')}/{uuid.uuid4().hex}"
    P.product_documents(load_catalog(spark, tables_dir)).write.json(path)
    return spark.read.schema(P.DOCUMENT_SCHEMA).json(path)
