"""Test that bounded hash sampling returns the first rows of a full sort by hash."""

from pyspark.sql.functions import col, xxhash64

from stumpline.llm.sampling import sample_rows_by_hash


def test_samples_lowest_hashes_per_key_and_all_rows_of_small_groups(spark):
    df = spark.range(5000).withColumns({"small": col("id") < 3, "lot": xxhash64("id")})
    sorted_rows = sorted((row.small, row.lot % 2**64, row.id) for row in df.collect())
    sampled = sample_rows_by_hash(df, col("lot"), 70, ["small"]).orderBy(
        "small", "place"
    )
    assert [row.id for row in sampled.collect()] == [
        row_id for *_, row_id in sorted_rows[:70] + sorted_rows[-3:]
    ]
