"""Tests for reading directories with one file per document. Contents are synthetic, some deliberately corrupt."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stumpline.schemas import MATCHES
from stumpline.sources import crawling
from stumpline.sources.documents import read_document_files, stream_document_files
from stumpline.streaming.loads import start_cleaning
from tests.rows import july, listing, payload, values

FILE_CONTENTS = {
    "2026-07-01/feed_id=1.json": payload(listing("m")).encode(),
    "2026-07-01/feed_id=2/deep/matches.json": "﻿{\r\n é😀 }\n".encode(),
    "feed_id=3/run_date=2026-07-02/matches.json": b"\xff\x00{",
    "2026-07-02/feed_id=4.json": b"",
    "2026-07-02/.hidden.json": b"{}",
    "2026-07-02/_temporary/feed_id=5.json": b"{}",
    "2026-07-02/notes.txt": b"{}",
    "undated.json": b"{}",
}


@pytest.fixture
def folder(tmp_path) -> str:
    root = tmp_path / "saved files"
    for relative_path, content in FILE_CONTENTS.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)


@pytest.mark.parametrize("batch_bytes", [1, crawling.BATCH_BYTES])
def test_executor_file_listing_matches_driver_listing(
    spark, folder, monkeypatch, batch_bytes
):
    monkeypatch.setattr(crawling, "BATCH_BYTES", batch_bytes)
    executor_listed_df, driver_listed_df = (
        read_document_files(spark, path).withColumn("payload", F.hex("payload"))
        for path in (folder, f"{folder}*")
    )
    assert driver_listed_df.inputFiles() and not executor_listed_df.inputFiles()
    assert values(executor_listed_df, "feed_id", "run_date") == [
        (1, july(1)),
        (2, july(1)),
        (3, july(2)),
    ]
    assert values(executor_listed_df) == values(driver_listed_df)


def test_stream_tracks_processed_files_in_state_store(spark, warehouse, folder):
    for query in start_cleaning(warehouse, stream_document_files(spark, folder)):
        query.awaitTermination()
        assert [
            state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
        ] == [4]
    source_logs = Path(warehouse.root).glob("checkpoints/*/sources/*/*")
    assert not any(b".json" in log.read_bytes() for log in source_logs)
    assert values(warehouse.clean(MATCHES).read(), "match_id") == [("m",)]
