"""Test place reports against hand-computed results, using synthetic places and pages."""

from fractions import Fraction
from random import Random

from placemill.jobs import JOBS
from placemill.operators import joins
from placemill.operators.similarity import near_duplicates
from placemill.sources.store import get_job_store
from tests.expected import expected_rows
from tests.support import (
    Tables,
    add_rows,
    assert_same_rows,
    timestamp_at,
    create_df,
    rows_of,
)


def make_place_page(place_id, body=""):
    return f'<link rel="canonical" href="/firm/{place_id}">{body}'


def write_place_pages(folder, bodies: dict):
    files = [
        {
            "file_id": n,
            "crawl_id": 1,
            "content": make_place_page(n, body).encode(),
            "saved_at": timestamp_at(),
        }
        for n, body in bodies.items()
    ]
    return add_rows(folder, "page_files", files)


def test_opening_hours_parses_all_ranges_in_visible_text(spark, tmp_path):
    all_week = "1,2,3,4,5,6,7"
    office_hours = ("1,2,3,4,5", 540, 1080, 45)
    cases = {
        "Пн–Пт 09:00–18:00, Сб–Вс 10:00–16:00": (all_week, 540, 1080, 57),
        "Пн, Ср, Пт 10:00–18:00": ("1,3,5", 600, 1080, 24),
        '<script>a="10:00-19:00"</script><!-- 1:00-2:00 -->Пн–Пт 9:00–18:00': office_hours,
        "Открыто круглосуточно": (all_week, 0, 1440, 168),
        "<td>Пт — Пн:</td><td>с 22:00 до 04:30</td>": ("1,5,6,7", 1320, 1710, 26),
        "Сб и Вс с 9:00 до 13:00 и с 14:00 до 18:00": ("6,7", 540, 1080, 16),
        "<li>Ежедневно 8:00-20:00<li>Сб круглосуточно<li>Вс выходной": (
            "1,2,3,4,5,6",
            0,
            1440,
            84,
        ),
        "<p>Пн–Пт 09:00–18:00<p>Доставка 11:00–23:00": office_hours,
        "Пн, " + "Вт, " * 20 + "Пт 10:00–18:00": ("1,2,5", 600, 1080, 24),
        "Сб, " * 50_000 + "по записи. Пн–Пт 09:00–18:00": office_hours,
        "Пн Вт Ср Чт Пт с 09:00 до 18:00": office_hours,
        "Сб\nПн–Пт 09:00–18:00; Вс 10:00–24:30": office_hours,
        "Пн–Пт 12:00–18:00, 09:00–13:00, 10:00–11:00": office_hours,
        "Вс 20:00–03:00; Пн 01:00–05:00": ("1,7", 60, 1620, 9),
        "Пн 08:00–10:00, Вт 11:00–19:00\nСр с 18:00\nЧт 9:00–10:00": (
            "1,2,4",
            480,
            1140,
            11,
        ),
        "Обновлено 10:00:00-03:00, вс выходной": None,
    }
    actual = rows_of(
        JOBS["opening_hours"](
            spark, write_place_pages(tmp_path, dict(enumerate(cases)))
        )
    )
    assert_same_rows(
        actual, [(n, n, *hours) for n, hours in enumerate(cases.values()) if hours]
    )


def test_only_valid_place_page_marks_place_as_reopened(spark, tmp_path):
    closure_notice = '<title>Место закрыто</title><link rel="canonical" href="/city">'
    responses_after_404 = {
        1: {"client": "browser", "body": make_place_page(1)},
        2: {"client": "http", "http_status": 203, "body": make_place_page(2)},
        3: {"client": "browser", "body": closure_notice},
        4: {"client": "http", "http_status": 200, "body": "<h1>Проверка доступа</h1>"},
        5: {"client": "http", "http_status": 410, "body": make_place_page(5)},
    }
    log = []
    for place, last_response in responses_after_404.items():
        history = (
            {"http_status": 200, "body": make_place_page(place)},
            {"http_status": 404},
            last_response,
        )
        for day, response in enumerate(history):
            request = {
                "fetch_id": len(log),
                "url": f"/firm/{place}",
                "fetched_at": timestamp_at(days=day),
            }
            log.append(request | response)
    actual = rows_of(
        JOBS["closed_places"](spark, add_rows(tmp_path, "fetch_log", log * 2))
    )
    assert sorted(actual) == [
        (place, timestamp_at(), timestamp_at(days=1), 1 + (place == 5))
        for place in (3, 4, 5)
    ]


def test_paging_check_counts_every_captured_page_number(spark, tmp_path):
    add_rows(
        tmp_path,
        "crawls",
        [{"crawl_id": 1, "kind": "probe", "base_url": "https://a/s1"}],
    )
    pages = [
        {
            "crawl_id": 1,
            "url": f"https://a/s1/page/{page_no}",
            "html": f'<a href="/firm/{place}">',
        }
        for page_no, place in [(1, 1), ("01", 1), (2, 2), (21, 3), (900, 3)]
    ]
    actual = rows_of(
        JOBS["paging_method_check"](spark, add_rows(tmp_path, "probe_pages", pages))
    )
    assert sorted(actual) == [
        (1, "parameter", 0, 0, "untested"),
        (1, "path", 4, 3, "repeats"),
    ]


def test_nearby_competitors_handles_dense_areas_poles_and_antimeridian(
    spark, tmp_path, monkeypatch
):
    rng, bodies = Random(3), {}
    for n in range(500):
        jitter = rng.uniform(0, 0.008), rng.uniform(0, 0.008)
        coordinates = [(71.4 + jitter[0], 51 + jitter[1]), (71.4, 51)]
        coordinates += [(rng.uniform(-180, 180), 90 - jitter[1])]
        coordinates += [
            (rng.choice([-1, 1]) * (180 - jitter[0]), jitter[1] - 0.004),
            (n / 10, -20),
        ]
        category_text = rng.choice(
            ["", "как доехать. КАФЕ, Бары.", "как доехать. Суши."]
        )
        description = f'{category_text} {rng.choice(["", "Оценка 4.1", "Оценка 4.5"])}'
        bodies[n] = f'<meta name="description" content="{description}">'
        bodies[n] += '<meta property="og:image" content="?center=%f,%f">' % rng.choice(
            coordinates
        )
    tables = Tables(add_rows(write_place_pages(tmp_path, bodies), "crawls", []))
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 8)
    actual = rows_of(JOBS["nearby_competitors"](spark, tables.folder))
    assert_same_rows(actual, expected_rows("nearby_competitors", tables))


def test_venues_merge_through_unsaved_ids_and_rerun_applies_new_redirects(
    spark, tmp_path
):
    def merge_with_redirects(*redirects):
        log = [
            {"fetch_id": a, "url": f"/firm/{a}", "final_url": f"/firm/{b}"}
            for a, b in redirects
        ]
        JOBS["place_master_merged"](
            spark, add_rows(tmp_path, "fetch_log", log), str(tmp_path)
        )
        store = get_job_store(spark, str(tmp_path), "place_master_merged")
        return dict(rows_of(store.read("venue_of")))

    titles = {
        2: "Плов, улица Мира, 5",
        3: "ПЛОВ!, улица Мира, 5",
        4: "Чай, аллея",
        5: "Бар, тупик",
    }
    add_rows(tmp_path, "crawls", [{"crawl_id": 1, "city_id": 1}])
    write_place_pages(
        tmp_path, {n: f"<title>{title}</title>" for n, title in titles.items()}
    )
    assert merge_with_redirects((4, 1)) == {2: 2, 3: 2, 4: 4, 5: 5}
    assert merge_with_redirects((1, 3), (3, 1)) == {2: 2, 3: 2, 4: 2, 5: 5}


def test_near_duplicates_has_high_recall_at_low_threshold(spark):
    items = [
        (2 * pair + side, 1, [f"{pair}-{n}" for n in range(5 * side, 20 + 5 * side)])
        for pair in range(300)
        for side in (0, 1)
    ]
    items_df = create_df(
        spark, items, "item_id BIGINT, block BIGINT, tokens ARRAY<STRING>"
    )
    assert 290 <= near_duplicates(items_df, Fraction(3, 5)).count() <= 300
