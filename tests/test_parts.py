"""Test part files that tasks write to a mounted disk. Unusual and malformed text is synthetic."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from placemill.sources import exports
from placemill.sources.filesystem import Location
from tests.support import timestamp_at, create_df, session_settings

TEXTS = [None, "", " a ", '"', "a,b", "a\nb", "\r", "\\", "#", "\0", "ё🍵"]
HEADERS = {
    "id": "№",
    "quick_name": 'Имя, "кратко"',
    "score": "Балл",
    "collected_at": "Дата",
}
SCHEMA = """crawl_id BIGINT, id BIGINT, filename STRING, url STRING, quick_name STRING,
    score DOUBLE, collected_at TIMESTAMP"""


def read_part_files(root):
    files = (file for file in root.rglob("*") if file.is_file())
    return {
        (str(f.parent.relative_to(root)), f.name[:10], f.suffix): f.read_bytes()
        for f in files
    }


@pytest.mark.parametrize(
    ("write", "odd_crawl"),
    [
        (exports.write_url_lists, None),
        (exports.write_metadata, -(2**62)),
        (partial(exports.write_csv, headers=HEADERS), None),
    ],
)
def test_direct_disk_writes_match_hadoop_writer_output(
    spark, tmp_path, monkeypatch, write, odd_crawl
):
    crawl_ids = [odd_crawl, -1, 0, 7, 7, 7, 2**62 + 1]
    rows = [
        (crawl_ids[n % 7], n, *[TEXTS[n % 11]] * 3, n / 3, timestamp_at(seconds=n))
        for n in range(77)
    ]
    df = create_df(spark, rows, SCHEMA)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        with monkeypatch.context() as patch:
            patch.delattr(DataFrameWriter, "partitionBy")
            write(df, root=f"{tmp_path}/on disk")
        monkeypatch.setattr(Location, "is_on_disk", lambda location: False)
        write(df, root=f"{tmp_path}/elsewhere")
    part_files = read_part_files(tmp_path / "on disk")
    assert len(part_files) > 8 and part_files == read_part_files(tmp_path / "elsewhere")
    with pytest.raises(FileExistsError):
        write(df, root=f"{tmp_path}/on disk")


def test_invalid_utf8_bytes_are_written_unchanged(spark, tmp_path):
    entries_df = create_df(
        spark, [(1, 1, b"a\xff")], "crawl_id BIGINT, id BIGINT, url BINARY"
    )
    exports.write_url_lists(
        entries_df.withColumn("url", F.expr("string(url)")), f"{tmp_path}/lists"
    )
    assert sorted(read_part_files(tmp_path / "lists").values()) == [b"", b"1. a\xff\n"]
