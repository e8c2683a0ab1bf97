"""Tests for URL list gap detection and repair. The malformed lines and entries are synthetic."""

from pathlib import Path

from placemill.operators import ordered
from placemill.plans.list_repair import url_list_gaps, url_list_repair
from placemill.sources.store import get_job_store
from tests.support import add_rows, assert_same_rows, rows_of


def make_metadata_entry(crawl_id, entry_id, url):
    return {
        "crawl_id": crawl_id,
        "id": entry_id,
        "filename": "f",
        "url": url,
        "quick_name": "",
    }


def test_missing_part_files_are_detected_and_restored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 7)
    lines = [f"{n}. u{n}\n" for n in range(1, 101)]
    data_dir = add_rows(
        tmp_path / "in",
        "page_metadata",
        [make_metadata_entry(7, n, f"u{n}") for n in range(1, 101)],
    )
    (folder := tmp_path / "lists" / "crawl_id=7").mkdir(parents=True)
    for part in (1, 3):
        (folder / f"part-0000{part}.txt").write_text("".join(lines[20 * part :][:20]))
    lists_dir = str(folder.parent)
    out_dir = str(tmp_path / "out")

    gaps = rows_of(url_list_gaps(spark, data_dir, lists_dir))
    assert_same_rows(gaps, [(7, start, start + 19, 20, 20) for start in (1, 41, 81)])

    url_list_repair(spark, data_dir, out_dir, lists_dir)
    store = get_job_store(spark, out_dir, "url_list_repair")
    assert store.report == {"lines": 100, "restored": 60, "disputes": 0}
    parts = sorted(Path(store.folder("url_lists"), "crawl_id=7").iterdir())
    assert "".join(part.read_text() for part in parts) == "".join(lines)
    assert url_list_gaps(spark, data_dir, store.folder("url_lists")).isEmpty()


def test_repair_handles_conflicts_max_bigint_ids_and_invalid_entries(spark, tmp_path):
    max_id = (1 << 63) - 1
    texts = ["1. z", "1. a", "2) torn", f"{max_id}. far"]
    lines = [
        {"crawl_id": 1, "line_no": n, "line_text": text} for n, text in enumerate(texts)
    ]
    id_url_pairs = [
        (2, "c"),
        (2, "b"),
        (3, ""),
        (4, " x"),
        (5, "x\ry"),
        (6, "x\ny"),
        (-7, "x"),
    ]
    add_rows(
        tmp_path,
        "page_metadata",
        [make_metadata_entry(1, *pair) for pair in id_url_pairs],
    )
    data_dir = add_rows(tmp_path, "url_lines", lines)

    assert rows_of(url_list_gaps(spark, data_dir)) == [
        (1, 2, max_id - 1, max_id - 2, 1)
    ]
    assert_same_rows(
        rows_of(url_list_repair(spark, data_dir)),
        [
            (1, 1, "z", "list", True),
            (1, 2, "b", "metadata", True),
            (1, max_id, "far", "list", False),
        ],
    )
