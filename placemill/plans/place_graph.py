"""Graph jobs that connect places by redirects, shared contacts, links and text similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.listing_fields import place_links
from placemill.functions.text import normalize_text
from placemill.functions.urls import place_id_of
from placemill.operators import graph
from placemill.operators.joins import skew_join
from placemill.operators.picks import latest_per_key
from placemill.operators.similarity import near_duplicate_links, near_duplicates
from placemill.plans.downloads import ATTEMPT_ORDER
from placemill.plans.listing import link_sightings
from placemill.plans.page_fields import place_pages
from placemill.plans.places import MASTER_FACTS, latest_contacts, read_city_places
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.store import get_job_store
from placemill.sources.tables import read_table


def place_redirects(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Resolve redirect chains in the fetch log to each place's current id, and flag cycles."""
    requests = _requested_places(spark, data_dir, site)
    paths = graph.resolve_path_ends(_latest_redirects(requests))
    places = (
        requests.selectExpr("explode(array(source, target)) AS source")
        .dropna()
        .distinct()
    )
    return places.join(paths, "source", "left").selectExpr(
        "source AS place_id",
        "if(ends IS false, NULL, coalesce(target, source)) AS current_id",
        "if(ends IS false, NULL, int(coalesce(hops, 0))) AS hops",
        "ends IS false AS loops",
    )


def place_networks(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Group places into business chains connected by shared phone numbers or email addresses."""
    files = read_table(spark, data_dir, "page_files")
    places = stage(latest_contacts(files, site, "phone", "email"))
    # Link each place only to the lowest place id per contact to avoid a quadratic number of edges.
    contacts = places.unpivot(
        "place_id", ["phone", "email"], "kind", "contact"
    ).dropna()
    min_place_ids = contacts.groupBy("kind", "contact").agg(
        F.expr("min(place_id) AS target")
    )
    edges = skew_join(contacts, min_place_ids, ["kind", "contact"]).selectExpr(
        "place_id AS source", "target"
    )

    components = graph.connected_components(edges).toDF("place_id", "network_id")
    sizes = components.groupBy("network_id").count()
    networks = places.join(components, "place_id", "left").selectExpr(
        "place_id", "coalesce(network_id, place_id) AS network_id"
    )
    return skew_join(networks, sizes, ["network_id"]).selectExpr(
        "place_id", "network_id", "coalesce(count, 0) + 1 AS network_size"
    )


def link_discovery_depth(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute each place's BFS link depth from the first result pages, or null if unreachable."""
    first_pages = read_table(spark, data_dir, "listing_pages").where("page_no = 1")
    seeds = link_sightings(first_pages, site).selectExpr("place_id AS node").distinct()
    links = _page_links(spark, data_dir, site)
    places = (
        links.groupBy("target")
        .agg(F.expr("any(source = target)"))
        .toDF("node", "has_page")
    )
    return places.join(graph.bfs_depths(seeds, links), "node", "full").selectExpr(
        "node AS place_id", "depth", "has_page IS true AS has_page"
    )


def place_link_rank(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each place's PageRank over the directory's place-to-place links."""
    links = _page_links(spark, data_dir, site)
    in_degree = F.expr("count_if(source != target) AS in_links")
    places = links.groupBy(F.expr("target AS node")).agg(in_degree)
    scores = graph.page_rank(
        places, links.where("source != target"), iterations, damping
    )
    return places.join(scores, "node").withColumnRenamed("node", "place_id")


def similar_places(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    least_similarity: float = 0.8,
) -> DataFrame:
    """Find pairs of near-duplicate places within each city by name and address similarity.

    Strings are compared as sets of character trigrams, ignoring case and punctuation.
    """
    places = read_city_places(spark, data_dir, site, "name", "address")
    pairs = near_duplicates(_tokenize_names(places), Fraction(str(least_similarity)))
    return pairs.toDF("place_a", "place_b", "city_id", "similarity")


def place_master_merged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    least_similarity: float = 0.8,
) -> DataFrame:
    """Deduplicate places into one row per venue, merging ids linked by redirects or similarity.

    Each venue takes its facts from the most recently seen place and its id from the lowest place
    id. The `venue_of` table maps place ids to venue ids. A rerun overwrites both tables.
    """
    places = stage(read_city_places(spark, data_dir, site, *MASTER_FACTS))
    redirects = _latest_redirects(_requested_places(spark, data_dir, site))
    similarity_edges = near_duplicate_links(
        _tokenize_names(places), Fraction(str(least_similarity))
    )
    components = graph.connected_components(redirects.union(similarity_edges)).toDF(
        "place_id", "component"
    )
    members = places.join(components, "place_id", "left").withColumn(
        "component", F.coalesce("component", "place_id")
    )

    latest_cols = "file_id", "city_id", *MASTER_FACTS
    agg_exprs = [
        "min(place_id) AS venue_id",
        "array_join(sort_array(collect_list(place_id)), ',') AS place_ids",
        "count(*) AS place_count",
        f"max(struct(last_seen, {', '.join(latest_cols)}, place_id)) AS latest",
        "min(first_seen) AS first_seen",
        "sum(page_count) AS page_count",
    ]
    aggregated = members.groupBy("component").agg(*map(F.expr, agg_exprs))
    venues = aggregated.selectExpr(
        "venue_id",
        "place_ids",
        "place_count",
        "latest.place_id AS latest_place_id",
        *(f"latest.{name}" for name in latest_cols),
        "first_seen",
        "latest.last_seen",
        "page_count",
    )
    place_to_venue = skew_join(members, aggregated, ["component"]).select(
        "place_id", "venue_id"
    )
    with get_job_store(spark, out_dir, "place_master_merged").commit() as commit:
        commit.meanwhile(commit.write, "venue_of", place_to_venue)
        return commit.write(
            "venues", venues, venues="count(*)", merged="count_if(place_count > 1)"
        )


def _requested_places(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    """Return the place ids of each request's original URL (`source`) and final URL (`target`)."""
    return read_table(spark, data_dir, "fetch_log").select(
        place_id_of("url", site).alias("source"),
        place_id_of("final_url", site).alias("target"),
        *ATTEMPT_ORDER,
    )


def _latest_redirects(requests: DataFrame) -> DataFrame:
    redirects = requests.where("source != target")
    return latest_per_key(redirects, ["source"], ATTEMPT_ORDER).select(
        "source", "target"
    )


def _tokenize_names(places: DataFrame) -> DataFrame:
    """Tokenize name and address into trigrams for similarity search, with city as blocking key."""
    normalized = places.withColumn(
        "text", normalize_text(F.expr("concat(name, ' ', address)"))
    )
    trigrams = "regexp_extract_all(text, '(?=(...)).')"
    return normalized.where("city_id IS NOT NULL AND length(text) >= 3").selectExpr(
        "place_id AS item_id",
        "city_id AS block",
        f"array_distinct({trigrams}) AS tokens",
    )


def _page_links(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    """Return distinct (source, target) place links, plus a self-loop for each place with a page."""
    hrefs = place_links(site).all_attrs("href")
    targets = hrefs.then(F.transform, lambda href: place_id_of(href, site))
    pages = place_pages(
        read_table(spark, data_dir, "page_files"), site, targets=targets
    )
    links = pages.selectExpr(
        "place_id AS source", "explode(array_append(targets, place_id)) AS target"
    )
    return stage(links.where("target IS NOT NULL").distinct())
