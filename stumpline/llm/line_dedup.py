"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from stumpline.llm.html_text import trim_whitespace
from stumpline.operators.joins import semi_join, null_safe_join
from stumpline.sources.scratch import materialize


def drop_boilerplate_lines(
    pages: DataFrame,
    *,
    max_ratio: float = 0.05,
    min_pages: int = 3,
    id_column: str = "page_id",
    host_column: str = "host",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``host``, ``text`` without boilerplate, original ``n_lines`` and ``n_dropped``.

    A line is boilerplate for a host if it appears on more than ``max_ratio`` of the host's pages
    and on at least ``min_pages`` of them; the minimum protects hosts with few pages. Lines are
    trimmed and compared by a 64-bit hash. Blank lines are never dropped. The remaining lines are
    returned unchanged and in their original order.

    Counting shuffles only hashes, after partial aggregation within each task. Texts are shuffled
    once and never by host, so a very large host does not cause skew.

    A null text stays null, has zero lines and counts as a page. Pages with a null host belong to no
    site and keep all their lines. Rows with the same id, host and text count as one page, but each
    gets an output row. A null id is treated like any other id. Other columns are ignored, and empty
    input gives empty output.
    """
    df = pages.select(id_column, host_column, col(text_column).cast("string")).toDF(
        "id", "host", "text"
    )
    site_hash = when(col("host").isNotNull(), xxhash64("host"))
    # Materialize because this is read three times and the text often comes from expensive extraction.
    df = materialize(
        df.withColumns({"page": xxhash64("id", "host", "text"), "site": site_hash}),
        "site-pages",
    )

    lines = split("text", "\n")
    site_pages = df.filter(col("site").isNotNull())
    page_lines = site_pages.select(
        "site", "page", posexplode(lines).alias("place", "line")
    )
    trimmed = trim_whitespace(col("line"))
    occurrences = materialize(
        page_lines.filter(trimmed != "").withColumn("line", xxhash64(trimmed)),
        "site-lines",
    )
    site_totals = site_pages.groupBy("site").agg(count_distinct("page").alias("total"))
    line_frequencies = occurrences.groupBy("site", "line").agg(
        count_distinct("page").alias("pages")
    )
    line_frequencies = null_safe_join(
        line_frequencies.filter(col("pages") >= min_pages), site_totals, ["site"]
    )
    boilerplate = line_frequencies.filter(
        col("pages") / col("total") > max_ratio
    ).select("site", "line")
    drop_positions = (
        semi_join(occurrences, boilerplate)
        .groupBy("page")
        .agg(collect_set("place").alias("unwanted"))
    )

    annotated = null_safe_join(df, drop_positions, ["page"], "left").select(
        "id", "host", "unwanted", lines.alias("lines")
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "unwanted")
    retained_lines = transform(keep_positions, lambda pos: get("lines", pos))
    annotated = annotated.withColumn("wanted", coalesce(retained_lines, "lines"))
    n_lines, n_retained = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "wanted")
    )
    return annotated.select(
        col("id").alias(id_column),
        "host",
        array_join("wanted", "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - n_retained).alias("n_dropped"),
    )
