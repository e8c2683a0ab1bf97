"""Reports on page markup, used to write selectors and detect selector drift."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemill.functions import body_fields
from placemill.functions.dates import utc_week
from placemill.functions.head_fields import DESCRIPTION_TAG, OG_TAG, og_source
from placemill.functions.selectors import (
    block,
    combine,
    contains,
    element,
    first_of,
    mentions,
    source_match,
)
from placemill.functions.text import first_group, normalize_text, sql_string
from placemill.operators.joins import skew_join
from placemill.operators.picks import top_n_per_key
from placemill.plans.page_fields import place_pages, read_fields
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.filesystem import Location
from placemill.sources.scratch import stage
from placemill.sources.store import get_job_store
from placemill.sources.tables import read_table

CONTENT_LENGTH = 100
REPAIRED_FIELDS = ("address", "rating", "schedule", "category")

_METAS = {"metas": element("meta").all_elements()}
_NAMED_METAS = f"""
    filter(transform(metas, (meta, index) -> struct(
        index + 1 AS meta_no,
        if(meta.attrs['property'] != '', meta.attrs['property'], meta.attrs['name']) AS meta_key,
        substring(coalesce(meta.attrs['content'], ''), 1, {CONTENT_LENGTH}) AS content_head
    )), meta -> meta.meta_key != '')"""

# In raw HTML, the report matches og:description only in its usual, double-quoted form.
_OG_IN_SOURCE = r'property="og:description"\s+content="([^"]+)"'

_WORD = sql_string(r"(?U)\S+")
_CLASS_NAMES = f"array_distinct(regexp_extract_all(item.attrs['class'], {_WORD}, 0))"


def meta_tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the named meta tags of all saved pages, to see which fields could be extracted."""
    pages = read_fields(read_table(spark, data_dir, "page_files"), _METAS)
    return pages.selectExpr("file_id", f"inline({_NAMED_METAS})")


def meta_tag_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Report each page's meta tags, and whether its og:description and rating can be extracted."""
    parsed_og = OG_TAG.attr("content")
    raw_og = source_match(_OG_IN_SOURCE)
    fields = {
        **_METAS,
        "og_source": combine(og_source, parsed_og, raw_og),
        "og_text": first_of(parsed_og, raw_og),
        "rating_match": parsed_og.then(first_group, site.report_rating_pattern),
    }
    pages = read_fields(read_table(spark, data_dir, "page_files"), fields).selectExpr(
        "file_id",
        "size(metas) AS meta_count",
        f"{_NAMED_METAS} AS named",
        "size(named) AS named_count",
        "og_source",
        "og_text",
        "rating_match",
    )
    lines_sql = """explode(concat(
        array(concat(meta_count, ' meta tags')),
        transform(named, meta -> concat('  ', meta.meta_key, ': ', meta.content_head)),
        array(concat('og description (', og_source, '): ', coalesce(og_text, '')),
              concat('rating: ', coalesce(rating_match, 'not found'))))) AS line"""
    with get_job_store(spark, out_dir, "meta_tag_report").commit() as commit:
        report = commit.write("page_tags", pages)
        tsv_line = F.concat_ws(
            "\t", "file_id", F.regexp_replace("line", r"[\r\n]", " ")
        )
        report.selectExpr("file_id", lines_sql).select(tsv_line).write.text(
            commit.folder("report")
        )
    return report.drop("named")


def selector_drift(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Track the weekly hit rate of each selector that the parsers rely on."""
    selectors = {
        "title": element("title"),
        "h1": element("h1"),
        "description": DESCRIPTION_TAG,
        "og": OG_TAG,
        "address": block(*site.address_classes),
        "rating": block(*site.rating_classes),
        "schedule": block(*site.schedule_classes),
        "category": block(*site.category_classes),
        "about": block(*site.about_classes),
    }
    fields = {name: selector.exists() for name, selector in selectors.items()}
    selector_window = Window.partitionBy("finder").orderBy("week_start")
    return (
        read_fields(read_table(spark, data_dir, "page_files"), fields, ["saved_at"])
        .groupBy(utc_week("saved_at").alias("week_start"))
        .agg(
            F.expr("count(*) AS page_count"),
            *(F.expr(f"count_if({n}) AS {n}") for n in selectors),
        )
        .unpivot(["week_start", "page_count"], list(selectors), "finder", "hits")
        .selectExpr(
            "week_start",
            "finder",
            "page_count",
            "hits",
            "hits / page_count AS hit_share",
        )
        .withColumn("previous_share", F.lag("hit_share").over(selector_window))
    )


def markup_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag and class name usage across all saved pages, with first and last seen times."""
    fields = {"elements": element().all_elements()}
    tag_classes_sql = f"""flatten(transform(elements, item -> transform(
        if(item.attrs['class'] RLIKE {_WORD}, {_CLASS_NAMES}, array('')),
        name -> concat(item.tag, ' ', name))))"""
    pages = read_fields(read_table(spark, data_dir, "page_files"), fields, ["saved_at"])
    # Append each page's distinct tag/class pairs to its full list, so counting pages needs no
    # extra shuffle.
    page_usage = pages.selectExpr("saved_at", f"{tag_classes_sql} AS uses").selectExpr(
        "saved_at",
        "size(uses) AS use_count",
        "concat(uses, array_distinct(uses)) AS uses",
    )
    agg_exprs = {
        "element_count": "count_if(position < use_count)",
        "page_count": "count_if(position >= use_count)",
        "first_seen": "min(saved_at)",
        "last_seen": "max(saved_at)",
    }
    key_exprs = (
        "split_part(used, ' ', 1) AS tag",
        "split_part(used, ' ', 2) AS class_name",
    )
    return (
        page_usage.selectExpr(
            "saved_at", "use_count", "posexplode_outer(uses) AS (position, used)"
        )
        .groupBy("used")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .where("element_count > 0")
        .selectExpr(*key_exprs, *agg_exprs)
    )


def selector_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    least_share: float = 0.25,
) -> DataFrame:
    """Infer the new CSS classes for address, rating, schedule and category after a redesign.

    A place matches a class if a block of that class contains the same text as the field's known
    element on an earlier page of that place. For each field, the unknown class with the most
    matching places is selected from those matched by at least `least_share` of comparable places.
    The result is also written to `site.json` as settings that add the new classes to the known ones.
    """
    known_classes = {name: getattr(site, f"{name}_classes") for name in REPAIRED_FIELDS}
    texts = stage(
        _texts_by_place(read_table(spark, data_dir, "page_files"), site, known_classes)
    )
    known_texts = texts.where("is_known").selectExpr(
        "place_id", "text_hash", "holder AS field", "first_seen AS known_since"
    )
    candidates = texts.where("NOT is_known").withColumnRenamed("holder", "class_name")

    def count_places(join_keys: list[str], alias: str) -> DataFrame:
        baseline = known_texts.groupBy(*join_keys, "field").agg(
            F.expr("min(known_since) AS known_since")
        )
        joined = skew_join(candidates, baseline, join_keys, "inner").where(
            "known_since < last_seen"
        )
        return joined.groupBy("field", "class_name").agg(
            F.expr(f"count(DISTINCT place_id) AS {alias}"),
            F.expr("min(first_seen) AS first_seen"),
        )

    match_counts = count_places(["place_id", "text_hash"], "matched_places").drop(
        "first_seen"
    )
    scores = (
        match_counts.join(
            count_places(["place_id"], "compared_places"), ["field", "class_name"]
        )
        .selectExpr("*", "matched_places / compared_places AS match_share")
        .where(f"match_share >= {least_share}")
    )
    order_by = [F.desc("matched_places"), F.desc("match_share"), "class_name"]
    best_matches = top_n_per_key(scores, ["field"], order_by, 1, "choice").drop(
        "choice"
    )

    with get_job_store(spark, out_dir, "selector_repair").commit() as commit:
        repairs = commit.write("repairs", best_matches)
        settings = {
            f"{field}_classes": [*known_classes[field], class_name]
            for field, class_name in repairs.select("field", "class_name").take(
                len(known_classes)
            )
        }
        Location(spark, commit.folder("site.json")).create_text(
            json.dumps(settings, indent=1)
        )
    return repairs


def _texts_by_place(
    files: DataFrame, site: Site, known_classes: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Return first and last seen times per place, text hash and known field or unknown class."""
    fragments = [
        *site.about_classes,
        *(part for parts in known_classes.values() for part in parts),
    ]
    unknown_class = contains("").unless(mentions(*fragments))
    fields = {name: block(*parts).text() for name, parts in known_classes.items()}
    fields["address"] = first_of(*reversed(body_fields.address_markup_rules(site)))
    blocks = element("div", class_=unknown_class).all_elements(text=True)

    known_texts = ", ".join(
        f"struct(true AS is_known, '{name}' AS holder, {name} AS text)"
        for name in known_classes
    )
    candidate_texts = f"""flatten(transform(blocks, item -> transform(
        {_CLASS_NAMES}, name -> struct(false AS is_known, name AS holder, item.text))))"""
    return (
        place_pages(files, site, blocks=blocks, **fields)
        .selectExpr(
            "place_id",
            "saved_at",
            f"inline(concat(array({known_texts}), {candidate_texts}))",
        )
        .where("text != ''")
        .groupBy(
            "place_id", "is_known", "holder", _text_hash("text").alias("text_hash")
        )
        .agg(
            F.expr("min(saved_at) AS first_seen"), F.expr("max(saved_at) AS last_seen")
        )
    )


def _text_hash(text_col: str) -> Column:
    """Hash text ignoring case, whitespace and punctuation, which a redesign tends to change."""
    return F.xxhash64(F.replace(normalize_text(text_col), F.lit(" ")))
