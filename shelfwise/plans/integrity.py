"""Integrity check jobs over a folder of stored catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import integrity as I
from shelfwise.sources.tables import load_catalog


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_unique(load_catalog(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_foreign_keys(load_catalog(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_not_null(load_catalog(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_domains(load_catalog(spark, tables_dir))


def catalog_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.catalog_integrity_report(load_catalog(spark, tables_dir))
