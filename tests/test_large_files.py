"""Tests for parallel crawl file I/O on any file system. The malformed inputs are synthetic."""

import csv
import io
import json
from pathlib import Path
from random import Random

import pytest

from placemill.jobs import JOBS
from placemill.sources import exports, folders, scans
from placemill.sources.records import CSV, JSON_ARRAY, read_record_blocks
from tests.awkward import METADATA_ENTRY, JSON_TEXTS
from tests.expected import expected_rows
from tests.support import (
    Tables,
    add_rows,
    assert_same_rows,
    create_df,
    rows_of,
    session_settings,
)

HEADERS = {"id": "№", "url": "URL"}
SPECIAL_TOKENS = [
    '"',
    "\\",
    "}",
    "{",
    "]",
    ",",
    "\n",
    "\r\n",
    '\\"',
    '"},{"',
    "ё🍵",
    "a",
    " ",
]


@pytest.fixture
def small_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "2003",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(spark, settings):
        yield


def write_file(root: Path, relative_path: str, content: str | bytes) -> str:
    (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (root / relative_path).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    return str(root)


def generate_edge_case_texts(count: int) -> list[str]:
    rng = Random(count)
    return [
        "".join(rng.choices(SPECIAL_TOKENS, k=rng.choice([1, 5, 30])))
        for _ in range(count)
    ]


def test_skewed_crawl_is_written_as_independently_readable_parts(
    spark, tmp_path, mounted
):
    names = enumerate(generate_edge_case_texts(600))
    rows = [(7 if n % 4 else n % 24, n, f"f{n}", f"u{n}", name) for n, name in names]
    schema = (
        "crawl_id BIGINT, id BIGINT, filename STRING, url STRING, quick_name STRING"
    )
    df = create_df(spark, Random(0).sample(rows, len(rows)), schema)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        exports.write_url_lists(df, f"{mounted}/txt")
        exports.write_metadata(df, f"{mounted}/json")
        exports.write_csv(df, {"id": "№", "quick_name": "Имя"}, f"{mounted}/csv")

    def parse_csv(text):
        header, *records = csv.reader(io.StringIO(text, newline=""))
        assert header == ["\ufeff№", "Имя"]
        return records

    formats = {
        "txt": (str.splitlines, lambda row: f"{row[1]}. {row[3]}"),
        "json": (json.loads, lambda row: dict(zip(METADATA_ENTRY, row[1:]))),
        "csv": (parse_csv, lambda row: [str(row[1]), row[4]]),
    }
    for file_format, (parse, to_record) in formats.items():
        for crawl_id in {row[0] for row in rows}:
            parts = sorted((tmp_path / file_format / f"crawl_id={crawl_id}").iterdir())
            assert {part.suffix for part in parts} == {f".{file_format}"}
            assert len(parts) >= 5 if crawl_id == 7 else len(parts) <= 2
            actual = [
                record for part in parts for record in parse(part.read_bytes().decode())
            ]
            assert actual == [to_record(row) for row in rows if row[0] == crawl_id]


def test_reads_empty_hidden_and_unusually_named_files_on_any_file_system(
    spark, tmp_path, mounted, monkeypatch
):
    monkeypatch.setattr(scans, "FOLDERS_PER_SCAN", 2)
    monkeypatch.setattr(scans, "FILES_PER_MOUNT", 4)
    names = [
        "page.html",
        ".page.html",
        "_a",
        "_metadata",
        "a._COPYING_",
        "a+b %41[1]{ё}*.html",
    ]
    crawls = {"crawl [a] 1": 1, "_2": 2, "crawl_id=-3": -3}
    files = {
        (folder, name): f"{folder}/{name}".encode()
        for folder in crawls
        for name in names
    }
    files |= {(folder, name): b"" for folder in crawls for name in ("empty", ".empty")}
    for (folder, name), content in files.items():
        write_file(tmp_path / "my crawls", f"{folder}/{name}", content)
    for ignored in (
        "_2/old 5/page.html",
        "crawl [a] 1/x=1/page.html",
        "notes/page.html",
        "log 9",
    ):
        write_file(tmp_path / "my crawls", ignored, "ignored")

    expected = [
        (crawls[folder], name, content) for (folder, name), content in files.items()
    ]
    for root in (mounted, tmp_path):
        result_df = folders.read_folder_files(spark, f"{root}/my crawls").drop(
            "modified_at"
        )
        assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize(
    ("name", "text", "read"),
    [
        ("all_urls.txt", "1. a\n", folders.read_url_lines),
        ("metadata.json", "[]", folders.read_metadata_slices),
        (
            "a.csv",
            "№,URL\n1,a\n",
            lambda spark, root: folders.read_csv(spark, HEADERS, root),
        ),
    ],
)
def test_small_folders_are_batched_into_few_tasks(spark, tmp_path, name, text, read):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    crawl_ids = range(100 * sc.defaultParallelism)
    for crawl_id in crawl_ids:
        root = write_file(tmp_path, f"{crawl_id}/{name}", text)
    sc.setLocalProperty("spark.jobGroup.id", root)
    try:
        df = read(spark, root)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(root))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert 0 < sum(stage.numTasks for stage in stages) < len(crawl_ids) / 2
    assert sorted(rows_of(df.select("crawl_id"))) == [
        (crawl_id,) for crawl_id in crawl_ids
    ]
    assert df.sparkSession is spark and spark.conf.getAll == original_conf


def test_split_json_read_matches_whole_file_read(spark, tmp_path, small_splits):
    entries = [
        METADATA_ENTRY | {"id": n, "url": text}
        for n, text in enumerate(generate_edge_case_texts(30))
    ]
    entries[5:9] = [
        None,
        [{"a": [1, {}]}, {}] * 9,
        "}" * 50,
        METADATA_ENTRY | {"more": [{"a": {}}] * 20},
    ]
    compact = json.dumps(entries, separators=(",", ":"))
    indented = json.dumps(entries, indent=1)
    offset = compact.index(',{"id":20')
    texts = [text or "" for text in JSON_TEXTS] + [
        compact,
        f" {indented}\r\n",
        f"\ufeff{compact}",
    ]
    texts += [
        compact[:offset] + fault + compact[offset:]
        for fault in (",", ", ", '"', "][", ",x")
    ]
    texts += [compact[:offset], compact[:-1] + ",]", "[," + compact[1:], compact + "}"]
    for crawl_id, text in enumerate(texts):
        write_file(tmp_path / "crawls", f"{crawl_id}/metadata.json", text)
    root = write_file(
        tmp_path / "crawls",
        "99/metadata.json",
        compact.encode().replace(b"/firm", b"\xff"),
    )

    files = [
        {"crawl_id": n, "json_text": text}
        for n, text in [*enumerate(texts), (99, None)]
    ]
    tables = Tables(add_rows(tmp_path / "data", "metadata_files", files))
    result_df = JOBS["metadata_json_load"](spark, root, from_folders=True).drop(
        "upload_id"
    )
    expected = [row[1:] for row in expected_rows("metadata_json_load", tables)]
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize("grammar", [JSON_ARRAY, CSV])
def test_large_file_is_split_across_tasks(spark, tmp_path, grammar):
    text = (
        json.dumps([METADATA_ENTRY] * 20_000)
        if grammar.depth
        else "\ufeff" + '1,"a\nb"\n' * 200_000
    )
    root = write_file(tmp_path, "1/large", text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        offsets_df = scans.scan_folders(spark, root, "large", grammar.cut_at).select(
            "block_start"
        )
        blocks_df = read_record_blocks(spark, root, "large", grammar)
    blocks = sorted(rows_of(blocks_df.select("records_before", "text")))
    assert (
        offsets_df.distinct().count() > 4
        and max(len(block) for _, block in blocks) < len(text) / 5
    )
    assert grammar.separator.join(block for _, block in blocks) == text


def test_large_url_list_import_matches_table_import(spark, tmp_path, small_splits):
    rng = Random(0)
    lines = "".join(
        rng.choices(["1. еда", '"', "\n", "\n", "\r", "\r\n", "\u2028"], k=1500)
    )
    contents = [
        f"\ufeff{lines}\n\n".encode(),
        f"{lines}x".encode(),
        lines.encode() + b"\xff",
    ]
    for crawl_id, content in enumerate(contents):
        root = write_file(tmp_path / "crawls", f"{crawl_id}/all_urls.txt", content)
    files = [
        {"crawl_id": n, "path": "all_urls.txt", "content": c}
        for n, c in enumerate(contents)
    ]
    tables = Tables(add_rows(tmp_path / "data", "folder_files", files))
    result_df = JOBS["import_folders"](spark, root)
    assert_same_rows(rows_of(result_df), expected_rows("import_folders", tables))


def test_files_with_non_matching_names_are_not_opened(spark, tmp_path):
    write_file(tmp_path, "1/page.gz", "Reading this as compressed text would fail.")
    root = write_file(tmp_path, "1/a.csv", "№,URL\n1,a\n")
    assert rows_of(folders.read_csv(spark, HEADERS, root)) == [(1, "1", "a", 1)]


def test_multiline_csv_read_preserves_row_order(spark, tmp_path, small_splits):
    rows = [
        (str(n), text)
        for n, text in enumerate([*generate_edge_case_texts(200), '\n"' * 2000])
    ]
    for crawl_id, line_end in enumerate(["\n", "\r\n"]):
        text = io.StringIO()
        csv.writer(text, lineterminator=line_end).writerows([HEADERS.values(), *rows])
        write_file(
            tmp_path,
            f"{crawl_id}/a.csv",
            "\ufeff" * crawl_id + text.getvalue() + line_end,
        )
    expected = [
        (crawl_id, *row, n) for crawl_id in (0, 1) for n, row in enumerate(rows, 1)
    ]
    assert_same_rows(rows_of(folders.read_csv(spark, HEADERS, str(tmp_path))), expected)


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("", "header does not conform"),
        ('№,URL\n1,"a\n2,b\n', "never closed"),
        ("№,URL\n1,a,b\n", "2 well-formed fields"),
        ('№,URL\n1,a,"b"c\n', "2 well-formed fields"),
    ],
)
def test_malformed_csv_raises_error_with_file_name(spark, tmp_path, text, problem):
    with pytest.raises(Exception, match=f"3/a.csv: .*{problem}"):
        folders.read_csv(spark, HEADERS, write_file(tmp_path, "3/a.csv", text)).count()
