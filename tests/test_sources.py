"""Archive files on disk: the text source, the landing listing and pending hours."""

from __future__ import annotations

import gzip
import os

from eventlake import schemas
from eventlake.operators import bronze as B
from eventlake.sources import archive as A

# Made-up archive content for the test.
LINES = [
    '{"id":"1","type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-01-01T01:10:00Z"}',
    '{"id":"2","type":"WatchEvent","actor":{"login":"b"},"repo":{"name":"o/s"},"created_at":"2024-01-01T01:20:00Z"}',
    "not json",
]


def _write(folder: str, name: str, lines: list[str]) -> None:
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_gzipped_files_read_like_the_stored_table(spark, workdir):
    _write(workdir, "2024-01-01-1.json.gz", LINES)
    _write(workdir, "2024-01-01-01.json.gz", LINES[:1])
    from_files = A.read_archive_files(spark, workdir)
    assert sorted(r["file_name"] for r in from_files.select("file_name").distinct().collect()) == [
        "2024-01-01-01.json.gz", "2024-01-01-1.json.gz"]
    stored = spark.createDataFrame([("2024-01-01-1.json.gz", line) for line in LINES], schemas.ARCHIVE_LINES)
    a = sorted(map(tuple, B.classify_archive(from_files).collect()), key=str)
    b = sorted(map(tuple, B.classify_archive(stored).collect()), key=str)
    assert a == b
    assert B.bronze_events(from_files, "2024-01-01 01", "2024-01-01 01").count() == 2


def test_landing_listing_and_pending_hours(spark, workdir):
    _write(workdir, "2024-01-01-0.json.gz", LINES[:1])
    _write(workdir, "2024-01-01-02.json.gz", LINES[:1])
    _write(workdir, "2024-01-01-3.json.gz.part", LINES[:1])
    with gzip.open(os.path.join(workdir, "2024-01-01-4.json.gz"), "wb"):
        pass
    listing = A.list_landing_folder(spark, workdir)
    assert set(listing.columns) == {"path", "modified_at", "byte_size"}
    manifest = A.hour_manifest(spark, "2024-01-01 00", "2024-01-01 04")
    pending = sorted(r["hour"] for r in A.pending_hours(manifest, listing).collect())
    # The padded copy and the partial download do not count as landed; the empty file does.
    assert pending == [1, 2, 3]
    canonical = sorted(r["hour"] for r in A.landed_archives(listing).collect())
    assert canonical == [0, 4]
