"""shelfwise: product catalog and review analytics on Apache Spark.

The package turns raw product dumps and JSON Lines records into a six-table
catalog (products, customers, reviews, similarity links, categories and
product-category links), checks the catalog's integrity, publishes it as an
all-or-nothing snapshot and answers report and analytics questions over it.
Every job is a DataFrame plan that Catalyst optimizes and executors run.

Sub-packages:

* ``sources``   -- readers and writers: dump text files, JSON Lines, Parquet
  table folders, catalog snapshots and JDBC databases.
* ``functions`` -- reusable column expressions (text stripping, tokens,
  strict integer and date parsing, title keys).
* ``operators`` -- DataFrame-to-DataFrame building blocks: record framing,
  field extraction, normalization, integrity checks, reports, analytics,
  graph and approximate algorithms, models.
* ``plans``     -- end-to-end jobs that take a Spark session and a folder of
  tables, and compose the operators.
* ``streaming`` -- Structured Streaming jobs over arriving review files and
  dump files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
