import gzip
import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from placemill.llm import queries
from placemill.llm.capture_index import index_captures, merge_runs, url_key
from placemill.llm.warc import (
    UNKNOWN_TIME,
    read_archives,
    restore_pages,
    write_archives,
)
from tests.llm.support import assert_equals_sql, read_parquet_rows
from tests.support import add_rows, assert_same_rows, timestamp_at, create_df, rows_of

PAGE_SCHEMA = "page_id BIGINT, url STRING, captured_at TIMESTAMP, html STRING"


@given(st.lists(st.lists(st.integers(0, 9)), max_size=20))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(list(map(sorted, runs)))) == sorted(sum(runs, []))


def test_edge_case_pages_round_trip(spark, tmp_path):
    # A synthetic page that imitates a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 5
    bodies = {
        -3: fake_boundary,
        2: fake_boundary,
        None: fake_boundary,
        4: "é" * 50,
        5: "é" * 50,
    }
    bodies |= {
        6: "x" * 99,
        7: "x" * 99,
        8: "",
        9: random.Random(0).randbytes(1_000_000).hex(),
    }
    rows = [
        (n, f"http://é.test/{n}", timestamp_at(microseconds=7), body)
        for n, body in bodies.items()
    ]
    rows += [rows[0], rows[1], (10, "", timestamp_at(), "a")]
    pages_df = create_df(
        spark,
        [*rows, (11, None, None, None), (12, "a b\r\n", timestamp_at(), "")],
        PAGE_SCHEMA,
    )
    archive_dir = tmp_path / "archives é"
    write_archives(
        pages_df.withColumn("digest", F.lit(1)), str(archive_dir), file_bytes=1500
    )

    records_df = read_archives(spark, str(archive_dir))
    revisits_df = records_df.where("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload"
    )
    assert_same_rows(
        revisits_df.collect(), [(2, -3, None)] * 2 + [(None, -3, None), (5, 4, None)]
    )
    normalized_rows = [
        (11, None, UNKNOWN_TIME, ""),
        (12, "a%20b%0D%0A", timestamp_at(), ""),
    ]
    assert_same_rows(rows_of(restore_pages(records_df)), rows + normalized_rows)
    for record in records_df.collect():
        gzip_member = (archive_dir / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        header, _, rest = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )
        assert header.endswith(f"Content-Length: {len(rest) - 4}".encode())


def test_rejects_truncated_archive_and_ignores_orphan_files(spark, tmp_path):
    write_archives(
        create_df(spark, [(1, "u", timestamp_at(), "page")], PAGE_SCHEMA), str(tmp_path)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "lost-attempt.warc.gz").write_bytes(archive.read_bytes())
    assert read_archives(spark, str(tmp_path)).count() == 1
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="holds 0 of its 1 records"):
        read_archives(spark, str(tmp_path)).collect()


def test_archives_round_trip_through_mount_table(spark, mounted):
    rows = [(1, "http://a.test/", timestamp_at(), "page")]
    write_archives(create_df(spark, rows, PAGE_SCHEMA), f"{mounted}/archives")
    assert rows_of(restore_pages(read_archives(spark, f"{mounted}/archives"))) == rows


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert index_captures(read_archives(spark, str(tmp_path))).collect() == []


def test_url_keys(spark):
    expected_keys = {
        "HTTPS://me@www.Example.org:443/A/b/?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "//example.org#a?b": "org,example)/",
        "No URL": "no url",
        None: "",
    }
    urls_df = create_df(spark, [(url,) for url in expected_keys], "url STRING")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_index_is_globally_sorted_with_skewed_urls(spark):
    random_choice = random.Random(0).choice
    paths = ["hot"] * 30 + [*map(str, range(50)), "é", "😀", "\uffff", "2 1", "1\0"]
    timestamps = [timestamp_at(days=9999 * step) for step in range(-3, 4)]
    rows = [
        (n, f"http://a.test/{random_choice(paths)}", random_choice(timestamps), "")
        for n in range(-900, 2100)
    ]
    rows += [rows[0], (None, None, None, "")] * 2
    captures_df = (
        create_df(spark, rows, PAGE_SCHEMA)
        .withColumn("position", F.lit("x"))
        .repartition(7)
    )
    index_df = index_captures(captures_df, run_rows=150).orderBy("position")
    actual = rows_of(
        index_df.select(
            "page_id", "url", "captured_at", "html", "position", "capture_no"
        )
    )

    capture_counts = Counter()
    expected = []
    for row in sorted(rows, key=lambda r: (r[1] or "", r[2], r[0] or 0)):
        capture_counts[row[1]] += 1
        expected.append((*row, len(expected) + 1, capture_counts[row[1]]))
    assert actual == expected


def test_corpus_index_matches_reference_sql(spark, corpus):
    assert_equals_sql(queries.warc_index(spark, corpus), "warc_records.sql", corpus)


def test_payload_deduplication_matches_reference(spark, corpus, tmp_path):
    bodies = [
        None,
        "",
        "é" * 49,
        "é" * 50,
        *(page["html"] for page in read_parquet_rows(corpus, "pages")[:9]),
    ]
    pages = list(enumerate(random.Random(0).choices(bodies, k=60)))
    expected, first_id_by_payload = [], {}
    for page_id, html in pages:
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    data_dir = add_rows(
        tmp_path, "pages", [{"page_id": n, "html": html} for n, html in pages]
    )
    assert_same_rows(
        [row[:5] for row in rows_of(queries.warc_index(spark, data_dir))], expected
    )
