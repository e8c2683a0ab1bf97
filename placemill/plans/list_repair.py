"""Detect and repair ID gaps in numbered URL lists caused by manual edits or missing part files.

Part files load independently, so a missing one raises no error. Gaps can still be found and filled
because the collector assigns consecutive IDs starting at 1, and the metadata also records the ID
and URL of every saved page.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.operators.ordered import OrderedWindow, next_non_null, lag_values
from placemill.plans.url_lists import validate_lines, list_entries, read_lines
from placemill.sources.exports import format_url_list_line, write_url_lists
from placemill.sources.scratch import stage
from placemill.sources.store import get_job_store
from placemill.sources.tables import read_table

_ID_WINDOW = OrderedWindow(["crawl_id"], ["id"])


def reconcile_list_ids(lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one (crawl_id, id, url, origin, disputed) row per ID in a URL list or its metadata.

    The URL comes from the ID's first valid line, with origin 'list'. If there is none, it falls
    back to the minimum URL among the ID's metadata entries, with origin 'metadata'. Entries that
    can't round-trip through the list format are ignored. `disputed` flags IDs whose lines and
    entries have conflicting URLs.
    """
    metadata_lines = metadata.select(
        "crawl_id",
        F.col("url").alias("recorded"),
        format_url_list_line().alias("line_text"),
    )
    valid_metadata = validate_lines(metadata_lines).where(
        r"url = recorded AND NOT contains(url, '\r')"
    )
    candidates = list_entries(lines).unionByName(
        valid_metadata.select("crawl_id", "id", "url"), allowMissingColumns=True
    )
    return candidates.groupBy("crawl_id", "id").agg(
        F.expr("min(struct(isnull(line_no), line_no, url)).url AS url"),
        F.expr("if(count(line_no) > 0, 'list', 'metadata') AS origin"),
        F.expr("min(url) != max(url) AS disputed"),
    )


def url_list_gaps(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Report missing ID ranges in each URL list and how many IDs can be restored from metadata.

    IDs are expected to run from 1 to the maximum in the list or its metadata. Each gap is one row
    regardless of its length, so a mistyped, very large ID adds no cost. If `lists_dir` is set, list
    files are read from it instead of the `url_lines` table.
    """
    entries = _read_list_ids(spark, data_dir, lists_dir).where("id > 0")
    ids = stage(entries.selectExpr("crawl_id", "id", "origin = 'list' AS listed"))
    with_neighbours = _ID_WINDOW.scan(
        _ID_WINDOW.slice(ids),
        before=lag_values("id"),
        next_listed=next_non_null("if(listed, id, NULL)"),
    )
    # Group each gap's rows by the listed ID that follows the gap, which is null for a trailing gap.
    return (
        with_neighbours.withColumn("due", F.expr("coalesce(get(before, 0), 0) + 1"))
        .where("NOT listed OR id > due")
        .groupBy("crawl_id", F.expr("if(listed, id, next_listed) AS ended_by"))
        .agg(
            F.expr("min(due) AS first_id"),
            F.expr("max(if(listed, id - 1, id)) AS last_id"),
            F.expr("count_if(NOT listed) AS restorable"),
        )
        .selectExpr(
            "crawl_id",
            "first_id",
            "last_id",
            "last_id - first_id + 1 AS missing",
            "restorable",
        )
    )


def url_list_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Write URL lists deduplicated by ID, backfilling missing lines from the metadata.

    IDs are preserved, so the saved files keep their names. Returns the result of
    `reconcile_list_ids`. The `url_lists` output can be passed to other jobs as `lists_dir`. If
    `lists_dir` is set, list files are read from it instead of the `url_lines` table; a crawl with
    no list files has its list rebuilt from the metadata.
    """
    metrics = {
        "lines": "count(*)",
        "restored": "count_if(origin = 'metadata')",
        "disputes": "count_if(disputed)",
    }
    with get_job_store(spark, out_dir, "url_list_repair").commit() as commit:
        entries = commit.write(
            "entries", _read_list_ids(spark, data_dir, lists_dir), **metrics
        )
        write_url_lists(entries, commit.folder("url_lists"))
    return entries


def _read_list_ids(
    spark: SparkSession, data_dir: str, lists_dir: str | None
) -> DataFrame:
    metadata = read_table(spark, data_dir, "page_metadata", optional=True)
    return reconcile_list_ids(read_lines(spark, data_dir, lists_dir), metadata)
