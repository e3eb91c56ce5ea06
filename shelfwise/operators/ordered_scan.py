"""Running maximum along a stored order, computed in parallel.

Several jobs need, for each row, the greatest value seen so far in its
file: the opening line of the record a dump line belongs to, or the newest
review date received before a row.  A window over a whole file would put
the file in one task, so the order is cut into fixed-size chunks instead:

1. each chunk's own maximum (an aggregation),
2. the maximum over all earlier chunks of the file (a window over the small
   per-chunk table),
3. a running maximum inside each chunk (a window bounded by the chunk size),
   combined with the carried value.

Work per task is bounded by the chunk size however large one file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def running_max(df: DataFrame, part_cols: list[str], order_col: str, value: F.Column,
                out_col: str, inclusive: bool = True, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over earlier rows of the same
    partition (and the row itself when ``inclusive``), NULLs ignored.

    ``order_col`` must be an integer position within the partition (a line
    number or row index); ``value`` may be any orderable type, structs too.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_size))) \
                .withColumn("_val", value)
    per_chunk = chunked.groupBy(*part_cols, "_chunk").agg(F.max("_val").alias("_chunk_max"))
    earlier = Window.partitionBy(*part_cols).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_chunk.select(*part_cols, "_chunk",
                             F.max("_chunk_max").over(earlier).alias("_carry"))
    last = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*part_cols, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, last)
    local = chunked.withColumn("_local", F.max("_val").over(within))
    return (local.join(carry, [*part_cols, "_chunk"])
            .withColumn(out_col, F.greatest("_local", "_carry"))
            .drop("_chunk", "_val", "_local", "_carry"))
