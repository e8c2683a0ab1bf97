"""Tests for timetable jobs, using synthetic opening hours and hand-computed expected results."""

from placemill.jobs import JOBS
from placemill.operators import ordered
from tests.support import (
    add_rows,
    assert_same_rows,
    timestamp_at,
    get_final_plan,
    rows_of,
)


def write_hours_pages(folder, pages, table="hours_pages", first_id=0):
    """Write one page per (place_id, hours) pair, with timestamps one day apart."""
    rows = [
        {
            "file_id": file_id,
            "content": f'<link rel="canonical" href="/firm/{place_id}"><p>{hours}'.encode(),
            "saved_at": timestamp_at(days=file_id),
        }
        for file_id, (place_id, hours) in enumerate(pages, first_id)
    ]
    return add_rows(folder, table, rows)


def test_intervals_are_merged_and_split_at_midnight(spark, tmp_path):
    hours = "Пн 14:00–18:00, 01:00–03:00, 09:00–14:00; Вс с 22:00 до 02:00; Пн выходной"
    write_hours_pages(tmp_path, [(1, hours), (2, "Круглосуточно")])
    data_dir = write_hours_pages(
        tmp_path, [(2, "Ср 10:00–0:00"), (2, "по записи")], "page_files", 2
    )
    result_df = JOBS["weekly_timetables"](spark, data_dir)
    monday_rows = [(1, 0, 1, 0, 180), (1, 0, 1, 540, 1080)]
    sunday_row = (1, 0, 7, 1320, 1440)
    assert_same_rows(
        rows_of(result_df), [*monday_rows, sunday_row, (2, 2, 3, 600, 1440)]
    )
    assert get_final_plan(result_df).count("Exchange") == 1


def test_open_places_by_hour_prorates_partial_hours(spark, tmp_path):
    pages = [
        (1, "Вт 9:00–10:00"),
        (2, "Вт 9:00–10:00"),
        (3, "Вт 9:00–9:15, 9:45–10:30"),
    ]
    actual = rows_of(
        JOBS["open_places_by_hour"](spark, write_hours_pages(tmp_path, pages))
    )
    assert_same_rows(actual, [(2, 9, 3, 2, 2.5), (2, 10, 1, 0, 0.5)])


def test_hours_changes_ignores_rewording_and_pages_without_hours(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 2)
    hours_texts = [
        "Пн–Ср 9:00–18:00",
        "ср, вт, пн с 13:00 до 18:00 и с 9:00 до 13:00",
        "",
        "Пн–Вт 9:00–18:00; Ср 9:00–1:00",
    ]
    data_dir = write_hours_pages(
        tmp_path, [(1, hours) for hours in hours_texts] + [(2, "Круглосуточно")]
    )
    actual = rows_of(JOBS["hours_changes"](spark, data_dir))
    assert_same_rows(actual, [(1, 3, timestamp_at(days=3), 1, "3,4", 27.0, 34.0)])
