"""Test overwrite semantics and failure recovery for partitioned folders and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from stumpline.plans.loading import read_clean_files
from stumpline.schemas import INT, LONG, SCORES, TEXT, TableSpec, make_struct
from stumpline.sources import tables
from stumpline.sources.folders import PartitionedFolder
from stumpline.sources.scratch import Scratch, shared_root
from stumpline.sources.tables import KeyedTable, LookupKeys
from tests.rows import july, values

COUNTERS = TableSpec("counters", make_struct(id=LONG, value=INT), key=("id",))


@pytest.fixture
def folder(spark, tmp_path):
    """Return a folder with IDs 0 to 5 spread across partitions 0, 1 and 2."""
    partitioned_folder = PartitionedFolder(
        spark, str(tmp_path / "folder"), make_struct(id=LONG, part=LONG), "part"
    )
    partitioned_folder.overwrite(spark.range(6).withColumn("part", col("id") % 3))
    return partitioned_folder


def collect_ids(df):
    return [row[0] for row in values(df, "id")]


def test_replace_clears_listed_partition_and_preserves_unlisted_partitions(
    spark, folder
):
    original_files = folder.files_by_partition()["2"]
    folder.replace(spark.range(10, 11).withColumn("part", lit(0)), [0, 1])
    assert collect_ids(folder.read()) == [2, 5, 10]
    assert folder.files_by_partition()["2"] == original_files


def test_rewrite_failure_during_staging_leaves_data_unchanged(folder):
    failing_df = folder.read().withColumn(
        "id", when(col("id") == 4, raise_error("stop")).otherwise(0)
    )
    with pytest.raises(Exception, match="stop"):
        folder.rewrite(failing_df, [0, 1, 2])
    assert collect_ids(folder.read()) == [0, 1, 2, 3, 4, 5]
    assert not any(Path(f"{folder.path}.staging").iterdir())


def test_rewrite_interrupted_during_overwrite_loses_no_data(spark, folder, monkeypatch):
    def delete_partition_and_interrupt(*_args):
        for file in Path(folder.path).glob("part=0/*.parquet"):
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedFolder, "_swap_in", delete_partition_and_interrupt)
        folder.rewrite(folder.read([0]).withColumn("id", col("id") + 100), [0, 1])
    assert collect_ids(folder.read()) == [2, 5, 100, 103]

    folder.recover()
    assert collect_ids(spark.read.parquet(folder.path)) == [2, 5, 100, 103]
    folder.replace(spark.range(7, 8).withColumn("part", lit(0)), [0])
    assert collect_ids(folder.read()) == [2, 5, 7]


def test_update_rewrites_only_segments_with_matching_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "OPEN_SEGMENT_BYTES", 1)
    table = KeyedTable(spark, str(tmp_path / "table"), COUNTERS)
    table.overwrite(spark.range(0, 8, numPartitions=4).withColumn("value", lit(0)))
    files_before = table.folder.files_by_partition()

    keys = LookupKeys(spark.range(2, 5))
    table.update(
        keys,
        lambda existing_df: existing_df.filter("id != 3").withColumn(
            "value", col("value") + 1
        ),
    )

    files_after = table.folder.files_by_partition()
    assert [
        segment
        for segment in files_before
        if files_after[segment] == files_before[segment]
    ] == ["0", "3"]
    assert values(table.read()) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (4, 1),
        (5, 0),
        (6, 0),
        (7, 0),
    ]
    assert collect_ids(table.folder.read().filter("segment > 3")) == [2, 4]


@pytest.mark.parametrize("pushed_keys", [1000, 2])
def test_lookup_finds_edge_case_keys_with_and_without_pushdown(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr(tables, "PUSHED_KEYS", pushed_keys)
    names = [
        None,
        "",
        "it's",
        "back\\slash",
        "é😀 ",
        "${x}",
        *(f"other {i}" for i in range(30)),
    ]
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        TableSpec("names", make_struct(name=TEXT), key=("name",)),
    )
    table.overwrite(spark.createDataFrame(zip(names), "name string").repartition(12))
    for lookup_names in (names[:6], names[:1], [*names[1:20], "absent"]):
        result_df = table.lookup(
            LookupKeys(spark.createDataFrame(zip(lookup_names), "name string"))
        )
        assert {row.name for row in result_df.collect()} == set(lookup_names) - {
            "absent"
        }


def test_rebuild_caps_segment_count_and_puts_recent_rows_last(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 6})
    monkeypatch.setattr(tables, "HISTORY_SEGMENTS", 3)
    table = KeyedTable(spark, str(tmp_path / "table"), COUNTERS)
    df = spark.range(0, 6, numPartitions=6).withColumn("value", lit(0))
    table.rebuild(df, is_recent=col("id") == 1)
    assert values(table.folder.read(), "id", "segment") == [
        (0, 0),
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 2),
    ]


def test_failed_rebuild_preserves_data_and_smaller_rebuild_leaves_no_stale_rows(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "table"), COUNTERS)
    table.rebuild(spark.range(0, 3, numPartitions=3).withColumn("value", lit(0)))
    with pytest.raises(Exception, match="stop"):
        table.rebuild(
            spark.range(3).withColumn(
                "value", when(col("id") == 2, raise_error("stop")).otherwise(1)
            )
        )
    assert values(table.read()) == [(0, 0), (1, 0), (2, 0)]
    table.rebuild(spark.range(7, 8, numPartitions=1).withColumn("value", lit(1)))
    assert values(table.read()) == [(7, 1)]


def test_overwrite_raises_on_missing_schema_column(spark, tmp_path):
    with pytest.raises(ValueError, match="value"):
        KeyedTable(spark, str(tmp_path / "table"), COUNTERS).overwrite(spark.range(1))


def test_read_clean_files_resolves_columns_by_name(spark, tmp_path):
    partition_dir = tmp_path / "run_date=2026-07-01"
    partition_dir.mkdir()
    runs = pa.array([7, 7], pa.int32())
    pq.write_table(
        pa.table({"EXTRA": [1, 2], "RUNS": runs, "Match_Id": ["a", "a"]}),
        partition_dir / "shouted.parquet",
    )
    pq.write_table(pa.table({"match_id": ["b"]}), partition_dir / "narrow.parquet")
    (partition_dir / "notes.txt").write_text("not a data file")
    loaded_df = read_clean_files(spark, str(tmp_path), SCORES)
    assert values(loaded_df) == [
        ("a", None, None, 7, None, None, july(1)),
        ("b", None, None, None, None, None, july(1)),
    ]


def test_scratch_removes_only_its_own_folder(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    with Scratch(spark, str(tmp_path)) as scratch:
        assert scratch.save(spark.range(3), "numbers").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
