"""Build blocking keys that cover every near-duplicate pair but separate texts that only share a template.

Implements prefix and positional filtering for exact similarity joins (Xiao et al., 2008), using
document frequencies computed over all shingles of all input texts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode, row_number, size

from stumpline.sources.scratch import Scratch


def rare_shingle_buckets(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Select the ``shingles`` to use as blocking keys (``buckets``) for each ``node`` and ``content``.

    Two sets with a Jaccard similarity of at least ``percent`` both retain their rarest shared shingle.
    All their other shared shingles are more frequent, so its rank within a set by descending frequency
    (``reach``) is an upper bound on their overlap. A shingle is pruned if it occurs in only one set, or
    if this bound is too low even for the smallest candidate set. A set with no remaining shingles has
    no near duplicate and is omitted from the output.

    ``sets`` is scanned twice. Rows are never collected per shingle, so any number of sets may share one.
    """
    exploded = sets.select(
        "node", "content", size("shingles").cast("long"), explode("shingles")
    )
    exploded = exploded.toDF("node", "content", "size", "shingle")
    shared = scratch.save(
        exploded.groupBy("shingle").count().filter(col("count") > 1), "shared-shingles"
    )

    frequency_window = Window.partitionBy("node", "content").orderBy(
        desc("count"), "shingle"
    )
    ranked = exploded.join(shared, "shingle").withColumn(
        "reach", row_number().over(frequency_window).cast("long")
    )
    prefixes = scratch.save(
        ranked.filter(100 * col("reach") >= percent * col("size")), "rare-shingles"
    )

    min_sizes = scratch.save(
        prefixes.groupBy("shingle").agg(F.min("size").alias("smallest")),
        "smallest-partners",
    )
    positional_filter = (100 + percent) * col("reach") >= percent * (
        col("size") + col("smallest")
    )
    candidates = prefixes.join(min_sizes, "shingle").filter(positional_filter)
    return candidates.groupBy("node", "content").agg(
        collect_list("shingle").alias("buckets")
    )
