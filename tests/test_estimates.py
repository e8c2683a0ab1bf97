"""Tests for approximate jobs: models by holdout accuracy, sketches by their error bounds.

All places and pages here are synthetic.
"""

import json
import math
from collections import Counter
from pathlib import Path
from random import Random
from statistics import fmean, median

import numpy as np
import pytest

from placemill.jobs import JOBS
from placemill.models.bills import train_bill_model
from placemill.models.classifiers import classify, train_classifier
from placemill.sources.store import get_job_store
from placemill.sources.tables import SCHEMAS
from tests.brute_force.pages import week_start, place_of
from tests.brute_force.places import master
from tests.support import Tables, add_rows, timestamp_at, create_df, group_by, rows_of

CATEGORY_PROFILES = {
    "Кофейни": ("зерно", 1000),
    "Бары": ("пиво", 4000),
    "Суши": ("ролл", 9000),
}
OTHER_PAGES = {
    "blocked": "<h1>Проверка</h1><form>",
    "gone": "<h1>Закрыто</h1><p>Не работает",
}
MODELS = ("page_kind_model", "category_model", "bill_model")


def make_page_file(file_id, html, day=0):
    columns = {"file_id": file_id, "crawl_id": 1, "filename": str(file_id)}
    return columns | {"content": html.encode(), "saved_at": timestamp_at(days=day)}


def make_place_page(place_id, description="", body=""):
    return (
        f'<title>Место {place_id}</title><link rel="canonical" href="/firm/{place_id}">'
        f'<meta name="description" content="{description}">{body}'
    )


def write_model_dataset(folder, spoilt_for=None) -> str:
    """Write a dataset of place pages, pages of other kinds and edge-case rows.

    Each place's about text correlates with its category and bill. The holdout labels are
    corrupted for the model named by `spoilt_for`.
    """
    rng, files, labels = Random(6), [], []
    for n in range(400):
        category = rng.choice(list(CATEGORY_PROFILES))
        word, bill = CATEGORY_PROFILES[category]
        bill = 2**63 - 1 if n == 1 else int(bill * rng.uniform(0.8, 1.2))
        kind = rng.choice(["place"] * 4 + list(OTHER_PAGES))
        label = "gone" if n % 37 == 1 else kind
        if n % 5 == 0:
            category = "Столовые" if spoilt_for == "category_model" else category
            bill = 7 if spoilt_for == "bill_model" else bill
            label = "home" if spoilt_for == "page_kind_model" else label
        description = f"как доехать. {category}, Веранды. Оценка {3 + n % 20 / 10:.1f}, {n} отзывов"
        about = f'<div class="about">зал {word} {rng.choice(["двор", "вид"])}</div>'
        page = make_place_page(
            n,
            f"{description}, чек {bill} тнг" if n % 7 else "",
            about if n % 23 else "",
        )
        files.append(make_page_file(n, OTHER_PAGES.get(kind, page)))
        labels.append({"file_id": n, "label": label})
    files += [make_page_file(400, ""), make_page_file(401, "") | {"content": b"\xff"}]
    labels += [
        {"file_id": 2, "label": "home"},
        {"file_id": 3},
        labels[4],
        {"file_id": 999},
    ]
    add_rows(folder, "crawls", [])
    add_rows(folder, "page_labels", labels)
    return add_rows(folder, "page_files", files)


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_model_dataset(tmp_path_factory.mktemp("market"))


@pytest.fixture(scope="module")
def trained(spark, market, tmp_path_factory):
    """Train each model on the `market` dataset and return its output rows and job store."""
    out_dir = str(tmp_path_factory.mktemp("models"))
    rows = {job: rows_of(JOBS[job](spark, market, out_dir)) for job in MODELS}
    return {job: (rows[job], get_job_store(spark, out_dir, job)) for job in MODELS}


def predictions_by_id(rows):
    return {row[0]: row[3] for row in rows}


@pytest.mark.parametrize("job", ["page_kind_model", "category_model"])
def test_classifiers_beat_majority_class_baseline(trained, job):
    rows, store = trained[job]
    by_split = group_by(rows, lambda row: row[2])
    label_counts = Counter(row[1] for row in by_split["train"])
    accuracy = fmean(row[1] == row[3] for row in by_split["test"])
    baseline = fmean(
        row[1] == label_counts.most_common(1)[0][0] for row in by_split["test"]
    )
    assert accuracy > 0.9 and accuracy > baseline + 0.2
    assert {row[3] for row in rows} <= set(label_counts)
    assert all((row[0] % 5 == 0) == (row[2] == "test") for row in rows if row[1])
    assert store.report["accuracy"] == pytest.approx(accuracy)
    assert store.report["baseline_accuracy"] == pytest.approx(baseline)
    assert set(store.report["accuracy_by_label"]) == set(label_counts)


def test_classifier_handles_high_cardinality_labels(spark):
    rows = [(n, f"label {n % 700}", [f"word {n % 700}", "common"]) for n in range(1200)]
    train_df = create_df(spark, rows, "id INT, label STRING, tokens ARRAY<STRING>")
    actual = rows_of(classify(train_df, "id", train_classifier(train_df)))
    assert (
        fmean(label == rows[n][1] and 0 < prob <= 1 for n, label, prob in actual) > 0.99
    )


def test_rare_token_affects_bill_prediction(spark):
    rows = [(1000 + 100 * (n % 7), [f"word {n % 600}"]) for n in range(3600)]
    rows += [(9000, ["икра"])] * 4
    train_df = create_df(spark, rows, "avg_check BIGINT, tokens ARRAY<STRING>")
    scored_df = (
        train_bill_model(train_df).transform(train_df).select("avg_check", "prediction")
    )
    predictions = dict(rows_of(scored_df))
    assert predictions[9000] > predictions[1300] + 0.1


def test_pages_with_conflicting_labels_are_unlabelled(trained):
    rows = {row[0]: row for row in trained["page_kind_model"][0]}
    assert set(rows) == set(range(401)) and all(
        0 <= row[4] <= 1 for row in rows.values()
    )
    assert [rows[n][2] for n in (2, 3, 4, 400)] == [
        "unlabelled",
        "train",
        "train",
        "unlabelled",
    ]


def test_bill_model_beats_median_baseline_despite_outlier(trained):
    rows, store = trained["bill_model"]
    by_split = group_by(rows, lambda row: row[2])
    median_bill = median(row[1] for row in by_split["train"])
    mae = fmean(abs(row[1] - row[3]) for row in by_split["test"])
    assert mae < 0.4 * fmean(abs(row[1] - median_bill) for row in by_split["test"])
    assert by_split["unlabelled"] and all(0 <= row[3] < 20_000 for row in rows)
    assert (
        store.report["baseline_error"]
        > store.report["mean_error"]
        == pytest.approx(mae)
    )


@pytest.mark.parametrize("job", MODELS)
def test_holdout_labels_do_not_leak_into_training(spark, trained, tmp_path, job):
    retrained_rows = rows_of(
        JOBS[job](spark, write_model_dataset(tmp_path, spoilt_for=job))
    )
    assert predictions_by_id(retrained_rows) == pytest.approx(
        predictions_by_id(trained[job][0])
    )


@pytest.mark.parametrize("job", MODELS)
def test_scoring_without_training_rows_requires_saved_model(
    spark, trained, tmp_path, job
):
    add_rows(tmp_path, "crawls", [])
    page = make_place_page(1, body='<div class="about">зал ролл вид</div>')
    data_dir = add_rows(tmp_path, "page_files", [make_page_file(1, page)])
    assert predictions_by_id(rows_of(JOBS[job](spark, data_dir))) == {1: None}
    scored_df = JOBS[job](spark, data_dir, model_dir=trained[job][1].folder("model"))
    assert predictions_by_id(rows_of(scored_df))[1] in (
        "place",
        "суши",
        pytest.approx(9000, rel=0.4),
    )


@pytest.mark.parametrize("job", [*MODELS, "place_segments"])
@pytest.mark.parametrize("places", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, tmp_path, job, places):
    for name in SCHEMAS:
        add_rows(tmp_path, name, [])
    page = make_place_page(1, "как доехать. Бары. Оценка 4.0, 3 отзыва, чек 500 тнг")
    add_rows(tmp_path, "page_labels", [{"file_id": 1, "label": "place"}])
    data_dir = add_rows(tmp_path, "page_files", [make_page_file(1, page)] * places)
    rows = rows_of(JOBS[job](spark, data_dir))
    assert len(rows) == places and all(None not in row for row in rows)


def test_segments_are_compact_and_centroid_distances_are_exact(spark, market, tmp_path):
    result_df = JOBS["place_segments"](spark, market, str(tmp_path))
    rows = {row[0]: row[1:] for row in rows_of(result_df)}
    places = [
        p
        for p in master(Tables(market))
        if None not in (p.rating, p.reviews, p.avg_check)
    ]
    _, segments, distances = map(
        np.array, zip(*(rows.pop(place.place_id) for place in places))
    )
    assert set(rows.values()) == {(False, None, None)}

    points = np.array(
        [(p.rating, math.log1p(p.reviews), math.log1p(p.avg_check)) for p in places]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    assert np.sum(distances**2) <= 0.6 * np.sum(points**2)
    centroids_df = get_job_store(spark, str(tmp_path), "place_segments").read("centres")
    assert dict(rows_of(centroids_df.select("segment", "places"))) == Counter(
        segments.tolist()
    )


def test_fewer_distinct_points_than_k_yield_one_segment_per_point(spark, tmp_path):
    pages = [
        make_place_page(n, f"Оценка 4.{n % 3}, 3 отзыва, чек 500 тнг") for n in range(9)
    ]
    data_dir = add_rows(
        tmp_path,
        "page_files",
        [make_page_file(n, page) for n, page in enumerate(pages)],
    )
    rows = rows_of(JOBS["place_segments"](spark, data_dir))
    assert (
        len({(row[0] % 3, row[2]) for row in rows})
        == len({row[2] for row in rows})
        == 3
    )


def test_selector_repair_infers_renamed_css_classes_from_earlier_pages(spark, tmp_path):
    new_names = {"address": "q1", "rating": "q2", "schedule": "q3", "category": "q4"}
    files = []
    for n in range(12):
        texts = [f"улица {n}", f"4,{n}", f"до {n}:00", "Бар"]
        before = "".join(
            f'<div class="{c}">{t}</div>' for c, t in zip(new_names, texts)
        )
        texts[1] = f"4.{n}" if n % 3 else "5.0"
        after = "".join(
            f'<div class="{c}"> {t}</div>' for c, t in zip(new_names.values(), texts)
        )
        decoy = f'<div class="q9">{"Бар" if n < 4 else "Реклама"}</div>'
        files.append(
            make_page_file(
                n, make_place_page(n, body=f'{before}<div class="old">Бар</div>')
            )
        )
        files.append(
            make_page_file(100 + n, make_place_page(n, body=after + decoy), day=9)
        )

    result_df = JOBS["selector_repair"](
        spark, add_rows(tmp_path, "page_files", files), str(tmp_path)
    )
    assert dict(rows_of(result_df.select("field", "class_name"))) == new_names
    settings_path = Path(
        get_job_store(spark, str(tmp_path), "selector_repair").folder("site.json")
    )
    assert json.loads(settings_path.read_text())["rating_classes"] == ["rating", "q2"]


def test_approx_distinct_counts_are_within_tolerance_and_merge_across_runs(
    spark, tmp_path
):
    crawls = [
        {"crawl_id": n, "city_id": n % 2, "started_at": timestamp_at(days=13 * n)}
        for n in range(6)
    ]
    data_dir = add_rows(tmp_path / "data", "crawls", crawls)
    rng = Random(7)
    for batch in (range(3), range(2, 7)):
        urls = (
            f"/firm/{rng.choice([1, '', rng.randrange(20_000)])}" for _ in range(30_000)
        )
        entries = [{"crawl_id": rng.choice(batch), "url": url} for url in urls]
        add_rows(data_dir, "page_metadata", entries)
        actual = rows_of(
            JOBS["approx_distinct_places"](spark, data_dir, str(tmp_path / "out"))
        )

    scope_place_pairs = []
    for entry in Tables(data_dir).page_metadata:
        if entry.crawl_id < 6 and (place := place_of(entry.url)) is not None:
            crawl = crawls[entry.crawl_id]
            city = crawl["city_id"]
            month = crawl["started_at"].date().replace(day=1)
            scopes = (
                ("city_month", city, month),
                ("city", city, None),
                ("all", None, None),
            )
            scope_place_pairs += [(scope, place) for scope in scopes]
    expected = group_by(scope_place_pairs, lambda pair: pair[0])
    assert {row[:3]: row[3] for row in actual} == {
        key: len(rows) for key, rows in expected.items()
    }
    assert all(
        row[4] == pytest.approx(len(set(expected[row[:3]])), rel=0.05) for row in actual
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = Random(8)
    requests = [
        {
            "fetch_id": n,
            "client": "browser" if n < 5 else "http",
            "fetched_at": timestamp_at(microseconds=-(n % 2)),
            "elapsed_ms": None if n % 9 == 8 else int(rng.lognormvariate(6, 1)),
        }
        for n in range(40_000)
    ]
    data_dir = add_rows(tmp_path, "fetch_log", requests + requests[:9000])
    actual = rows_of(JOBS["approx_fetch_quantiles"](spark, data_dir))
    timed = [request for request in requests if request["elapsed_ms"] is not None]
    groups = group_by(
        timed, lambda request: (week_start(request["fetched_at"]), request["client"])
    )
    assert {row[:2] for row in actual} == set(groups)
    for week, client, count, max_latency, *quantiles in actual:
        latencies = sorted(request["elapsed_ms"] for request in groups[week, client])
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            assert (
                value
                in latencies[min_rank - 1 : math.ceil((probability + 0.005) * count)]
            )
