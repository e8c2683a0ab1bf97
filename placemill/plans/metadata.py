"""Jobs that load, merge and rebuild the metadata that describes each crawl's saved pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.body_fields import DOWNLOADER_TAG_PATTERN, extract_raw_heading
from placemill.functions.text import sql_string
from placemill.operators.joins import skew_join
from placemill.operators.picks import earliest_per_key, latest_per_key
from placemill.plans.page_fields import IS_READABLE
from placemill.plans.url_lists import expected_files
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources import folders
from placemill.sources.exports import write_metadata
from placemill.sources.scans import list_crawl_folders
from placemill.sources.scratch import stage
from placemill.sources.store import Store, TableSpec, get_job_store
from placemill.sources.tables import find_table, read_table

ENTRY_KEY = ["crawl_id", "id"]
ENTRY_VALUES = ["filename", "url", "quick_name", "collected_at"]

_VALUES = f"struct({', '.join(ENTRY_VALUES)})"
_ENTRY_ORIGIN = ["upload_id", "entry_no", "crawl_id", "status"]

# Read fields as VARIANT to preserve their JSON type, which distinguishes 7 from "7".
_ENTRY_SCHEMA = ", ".join(f"{name} VARIANT" for name in ["id", *ENTRY_VALUES])
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_JSON_STRING = sql_string(r'"(?:[^"\\]++|\\.)*+"')
_QUOTED_BRACE = sql_string(r'"(?:\{|\\u007[bB])')
_UTC_TIME = sql_string(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")


def parse_entries(files: DataFrame) -> DataFrame:
    """Parse each metadata file into one row per element, or one 'corrupt' row if not a JSON array.

    `status` is 'ok' for an object with an integer id and string filename, url and quick_name,
    otherwise 'invalid'. Only valid entries have parsed values; the rest keep their `source` text.
    """
    return _parse_slices(files.selectExpr("*", "0 AS entries_before", "true AS sound"))


def parse_sliced_files(slices: DataFrame) -> DataFrame:
    """Parse `folders.read_metadata_slices` like `parse_entries`, so a file can span several tasks.

    A syntax error anywhere marks the whole file as corrupt. Its `source` is a slice containing an
    error, or the start of the file if a quote or bracket is unclosed.
    """
    entries = stage(_parse_slices(slices))
    corrupt = earliest_per_key(
        entries.where("status = 'corrupt'"), ["upload_id"], ["source"]
    )
    return skew_join(
        entries, corrupt.select("upload_id"), ["upload_id"], "left_anti"
    ).union(corrupt)


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read entries from `metadata_files`, falling back to the crawl folders in `data_dir`."""
    if not find_table(spark, data_dir, "metadata_files") and list_crawl_folders(
        spark, data_dir
    ):
        return parse_sliced_files(folders.read_metadata_slices(spark, data_dir))
    return parse_entries(read_table(spark, data_dir, "metadata_files"))


def _parse_slices(files: DataFrame) -> DataFrame:
    def field_expr(name: str, json_type: str) -> str:
        has_type = f"schema_of_variant(entry.{name}) = '{json_type}'"
        return f"if({has_type}, try_cast(entry.{name} AS {json_type}), NULL)"

    string_fields = ("filename", "url", "quick_name")
    timestamp_str = (
        f"regexp_substr({field_expr('collected_at', 'STRING')}, {_UTC_TIME})"
    )
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL" for name in ("id", *string_fields)
    )
    return (
        _array_elements(files)
        .selectExpr(
            "*",
            f"{field_expr('id', 'BIGINT')} AS id",
            *(f"{field_expr(name, 'STRING')} AS {name}" for name in string_fields),
            f"try_cast({timestamp_str} AS TIMESTAMP) AS collected_at",
        )
        .selectExpr(
            "*",
            f"if(entry_no = 0, 'corrupt', if({has_required_fields}, 'ok', 'invalid')) AS status",
        )
        .selectExpr(
            "upload_id",
            "entry_no",
            "crawl_id",
            "status",
            *(
                f"if(status = 'ok', {name}, NULL) AS {name}"
                for name in ["id", *ENTRY_VALUES]
            ),
            "written_at",
            "if(status = 'ok', NULL, source) AS source",
        )
    )


def _array_elements(files: DataFrame) -> DataFrame:
    """Explode JSON arrays into entry_no, `source` text and, for objects, a parsed `entry`."""
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the text in an
    # array with its MD5 as a sentinel: only a single valid array then parses as exactly two arrays.
    wrapped_json = """concat('[', json_text, ', ["', md5(json_text), '"]]')"""
    is_array = "size(framed) = 2 AND framed[0] IS NOT NULL AND framed[1] = array(md5(json_text))"
    # Parsing strips the quotes from string elements. In the rare file where a string starts with a
    # brace, parse again with all strings blanked to distinguish those strings from objects.
    blanked = f"""from_json(regexp_replace(json_text, {_JSON_STRING}, '""'), 'ARRAY<STRING>')"""
    shapes = f"if(json_text RLIKE {_QUOTED_BRACE}, {blanked}, texts)"
    element = "struct(source AS source, startswith(shape, '{') AS is_object)"
    elements = f"zip_with(texts, {shapes}, (source, shape) -> {element})"
    whole_file = "array(struct(json_text AS source, false AS is_object))"
    lineage_cols = "upload_id", "crawl_id", "written_at"
    return (
        files.selectExpr(
            "*",
            f"from_json({wrapped_json}, 'ARRAY<ARRAY<STRING>>', {_STRICT_JSON}) framed",
        )
        .selectExpr("*", f"if(sound AND {is_array}, framed[0], NULL) AS texts")
        .selectExpr("*", "if(texts IS NULL, 0, int(entries_before) + 1) AS first_no")
        .selectExpr(
            *lineage_cols, "first_no", f"posexplode(coalesce({elements}, {whole_file}))"
        )
        .selectExpr(*lineage_cols, "first_no + pos AS entry_no", "col.*")
        # A single file can hold a very large crawl, so repartition before parsing to avoid skew.
        .repartition("upload_id", "entry_no")
        .selectExpr(
            "*", f"if(is_object, from_json(source, '{_ENTRY_SCHEMA}'), NULL) AS entry"
        )
    )


def metadata_json_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_folders: bool = False,
) -> DataFrame:
    """Load metadata JSON files, keeping valid entries and quarantining corrupt or invalid ones.

    With `from_folders`, `data_dir` holds crawl folders with JSON files instead of tables.
    """
    if from_folders:
        parsed = parse_sliced_files(folders.read_metadata_slices(spark, data_dir))
    else:
        parsed = parse_entries(read_table(spark, data_dir, "metadata_files"))
    with get_job_store(spark, out_dir, "metadata_json_load").commit() as commit:
        entries, quarantine = commit.sift(
            parsed,
            "status = 'ok'",
            good=TableSpec("entries", [*_ENTRY_ORIGIN, "id", *ENTRY_VALUES]),
            bad=TableSpec("quarantine", [*_ENTRY_ORIGIN, "source"]),
        )
    return entries.unionByName(quarantine.drop("source"), allowMissingColumns=True)


def metadata_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert metadata files from later runs into the stored table, keyed by crawl and id.

    The first run initializes the table from `page_metadata`. Jobs that list this store as their
    first input read its current entries instead of the original table.
    """
    store = get_job_store(spark, out_dir, "metadata_upsert")
    initialize_entries(store, data_dir)
    merge_entries(store, read_entries(spark, data_dir))
    return current_entries(store)


def initialize_entries(store: Store, data_dir: str) -> None:
    """Initialize the store's `page_metadata` table from `data_dir` if it does not exist yet."""
    if "page_metadata" in store:
        return
    metadata = read_table(store.spark, data_dir, "page_metadata")
    initial = latest_per_key(
        metadata, ENTRY_KEY, ["url", "filename", "quick_name", "collected_at"]
    ).selectExpr(
        "*",
        "CAST(NULL AS STRUCT<written_at TIMESTAMP, upload_id BIGINT, entry_no INT>) AS origin",
        f"if(false, {_VALUES}, NULL) AS at_start",
    )
    with store.commit() as commit:
        commit.upsert("page_metadata", initial, ENTRY_KEY)


def merge_entries(store: Store, entries: DataFrame) -> None:
    """Upsert the valid rows from `parse_entries` into the store and quarantine the rest.

    Upserted rows record their `origin`, which makes the merge idempotent and independent of file
    order. Updated rows keep their initial values in `at_start`.
    """
    entries = stage(entries)
    origin = "struct(written_at, upload_id, entry_no) AS origin"
    incoming = entries.where("status = 'ok'").selectExpr(
        *ENTRY_KEY, *ENTRY_VALUES, origin
    )
    initial_values = f"if(origin IS NULL, {_VALUES}, at_start) AS at_start"
    existing = store.rows_of("page_metadata", incoming, ENTRY_KEY)
    existing = existing.selectExpr(
        *ENTRY_KEY, "origin AS stored_origin", initial_values
    )
    changes = latest_per_key(incoming, ENTRY_KEY, ["origin"]).join(
        existing, ENTRY_KEY, "left"
    )
    upserts = changes.where("(origin <= stored_origin) IS NOT true").drop(
        "stored_origin"
    )
    rejected = entries.where("status != 'ok'").select(*_ENTRY_ORIGIN, "source")
    with store.commit() as commit:
        commit.upsert("page_metadata", upserts, ENTRY_KEY)
        commit.upsert("quarantine", rejected, ["upload_id"])
        metrics = {
            status: f"count_if(status = '{status}')"
            for status in ("corrupt", "invalid")
        }
        commit.count(commit.read("quarantine"), **metrics)


def current_entries(store: Store) -> DataFrame:
    """Return stored entries marked 'inserted', 'updated' or 'unchanged' since the initial load."""
    outcome = f"""
        CASE WHEN origin IS NULL OR {_VALUES} = at_start THEN 'unchanged'
             WHEN at_start IS NULL THEN 'inserted'
             ELSE 'updated' END AS outcome"""
    return store.read("page_metadata").selectExpr(*ENTRY_KEY, *ENTRY_VALUES, outcome)


def metadata_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Rebuild metadata for crawl folders that have none, using their URL lists and saved pages."""
    crawls_with_metadata = read_table(
        spark, data_dir, "page_metadata", optional=True
    ).select("crawl_id")
    url_lines = read_table(spark, data_dir, "url_lines")
    expected = expected_files(
        skew_join(
            url_lines, crawls_with_metadata.distinct(), ["crawl_id"], "left_anti"
        ),
        site,
    )
    files = (
        read_table(spark, data_dir, "page_files")
        .where(IS_READABLE)
        .withColumn(
            "quick_name",
            extract_raw_heading(
                F.expr("string(content)"), DOWNLOADER_TAG_PATTERN, site
            ),
        )
        .selectExpr("crawl_id", "filename", "quick_name", "saved_at AS collected_at")
    )
    rebuilt = expected.join(files, ["crawl_id", "filename"]).select(
        *ENTRY_KEY, *ENTRY_VALUES
    )
    with get_job_store(spark, out_dir, "metadata_rebuild").commit() as commit:
        metadata = commit.write("page_metadata", rebuilt)
        write_metadata(metadata, commit.folder("metadata_json"))
    return metadata
