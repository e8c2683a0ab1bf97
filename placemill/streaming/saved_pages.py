"""Streaming jobs that process page files as they are saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.urls import parse_filename_id
from placemill.operators.joins import skew_join
from placemill.operators.picks import top_n_per_key
from placemill.plans.catalogue import FILE_KEY, parse_numbered_files
from placemill.plans.page_fields import PAGE_ORDER, place_pages
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.store import Commit, TableSpec, get_job_store
from placemill.sources.tables import stream_table
from placemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming numbered page files to the catalogue, routing unreadable ones to `errors`."""
    store = get_job_store(spark, out_dir, "stream_catalogue")
    files = stream_table(spark, data_dir, "page_files", pace.files_per_batch)
    numbered_files = files.withColumn("id", parse_filename_id("filename", site)).where(
        "id IS NOT NULL"
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.sift(
            batch_df,
            "error IS NULL",
            good=TableSpec("catalogue", batch_df.drop("error").columns),
            bad=TableSpec("errors", [*FILE_KEY, "id", "error"]),
            append=True,
        )

    run_stream(parse_numbered_files(numbered_files, site), store, process_batch, pace)
    return store.read("catalogue")


def track_rating_changes(pages: DataFrame) -> DataFrame:
    """Return each place's current and previous ratings, and when the current one took effect."""
    pages = pages.selectExpr("place_id", "rating", "struct(saved_at, file_id) AS page")
    ratings = pages.groupBy("place_id", "rating").agg(F.expr("max(page) AS page"))
    latest_two_ratings = (
        top_n_per_key(ratings, ["place_id"], [F.desc("page")], 2, "age")
        .groupBy("place_id")
        .agg(
            F.expr("max(struct(page, rating)) AS now"),
            F.expr("max(struct(page, rating)) FILTER (WHERE age = 2) AS before"),
        )
    )
    agg_exprs = [
        "max(now.rating) AS rating",
        "max(before.rating) AS previous_rating",
        "min(page.saved_at) AS rating_since",
        "max(page.saved_at) AS last_seen",
    ]
    pages_since_change = skew_join(pages, latest_two_ratings, ["place_id"]).where(
        "before IS NULL OR page > before.page"
    )
    return pages_since_change.groupBy("place_id").agg(*map(F.expr, agg_exprs))


def stream_rating_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each place's current and previous ratings as pages arrive.

    Pages can arrive out of order, so the full rating history is stored and used to recompute
    the places affected by each micro-batch.
    """
    store = get_job_store(spark, out_dir, "stream_rating_changes")
    files = stream_table(spark, data_dir, "page_files", pace.files_per_batch)
    pages = place_pages(files, site, "rating").where("rating IS NOT NULL")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_pages = commit.append("rated_pages", batch_df, key=["place_id"])
        existing_pages = store.rows_of("rated_pages", new_pages, ["place_id"])
        commit.upsert(
            "ratings",
            track_rating_changes(new_pages.unionByName(existing_pages)),
            ["place_id"],
        )

    run_stream(
        pages.select("place_id", "rating", *PAGE_ORDER), store, process_batch, pace
    )
    return store.read("ratings")
