"""Join hint for joining per-document results back to the corpus."""

from pyspark.sql import DataFrame


def hint_shuffle_hash_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow DataFrame with at most about one row per document.

    It grows with the corpus, so it is never broadcast. The hint makes it the build side and streams the
    documents, whereas Spark's default sort-merge join would sort, and therefore spill, the whole corpus.
    """
    return df.hint("shuffle_hash")
