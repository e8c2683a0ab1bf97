"""Competitor metrics within walking distance of each place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.head_fields import map_coordinates
from placemill.functions.text import sql_string
from placemill.operators.joins import skew_join
from placemill.operators.spatial import points_within
from placemill.plans.page_fields import place_pages
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.tables import read_table


def nearby_competitors(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE, metres: int = 500
) -> DataFrame:
    """Count each place's neighbours, competitors and higher-rated competitors.

    Also returns the nearest competitor. Competitors share at least one category. Places with the
    same coordinates, categories and rating are grouped before the spatial join, which limits the
    number of pairs when thousands of places share a mall or a default map position.
    """
    places = stage(_place_profiles(read_table(spark, data_dir, "page_files"), site))
    group_aggs = F.expr("min(place_id) AS first_id"), F.expr("count(*) AS places")
    groups = stage(places.groupBy("profile").agg(*group_aggs))
    members = skew_join(places, groups, ["profile"], "inner").select(
        "place_id", "first_id"
    )
    other_members = members.where("place_id != first_id").groupBy("first_id")

    is_competitor = "arrays_overlap(here.categories, there.categories) AS rival"
    pairs = points_within(groups.select("profile.*", "first_id", "places"), metres)
    pair_aggs = [
        "sum(there.places) - 1 AS neighbours",
        "sum(if(rival, there.places, 0)) - 1 AS rivals",
        "sum(if(rival AND there.rating > here.rating, there.places, 0))"
        " FILTER (WHERE here.rating IS NOT NULL) AS better_rivals",
        "min(struct(metres, there.first_id AS id))"
        " FILTER (WHERE rival AND there.first_id != here.first_id) AS outside",
    ]
    neighbour_stats = (
        pairs.selectExpr("*", is_competitor)
        .groupBy("here.first_id")
        .agg(*map(F.expr, pair_aggs))
    )
    group_stats = neighbour_stats.join(
        other_members.agg(F.expr("min(place_id) AS second_id")), "first_id", "left"
    )

    nearest_in_group = (
        "struct(0 AS metres, if(place_id = first_id, second_id, first_id) AS id)"
    )
    return (
        skew_join(members, group_stats, ["first_id"], "inner")
        .selectExpr(
            "*",
            f"least(outside, if(second_id IS NULL, NULL, {nearest_in_group})) AS nearest",
        )
        .selectExpr(
            "place_id",
            "neighbours",
            "rivals",
            "better_rivals",
            "nearest.id AS nearest_rival_id",
            "nearest.metres AS nearest_rival_m",
        )
    )


def _place_profiles(files: DataFrame, site: Site) -> DataFrame:
    """Return each place's latest valid position and its latest page's rating and categories."""
    pages = place_pages(files, site, "rating", "categories", position=map_coordinates())
    order_key = "struct(saved_at, file_id)"
    places = pages.groupBy("place_id").agg(
        F.expr(f"max_by(struct(rating, categories), {order_key}) AS facts"),
        F.expr(
            f"max_by(position, {order_key}) FILTER (WHERE position IS NOT NULL) AS position"
        ),
    )
    categories = (
        f"lower(coalesce(facts.categories, {sql_string(site.default_category)}))"
    )
    return places.where("position IS NOT NULL").selectExpr(
        "place_id",
        f"""struct(position.longitude, position.latitude, facts.rating,
            sort_array(array_distinct(split({categories}, ', '))) AS categories) AS profile""",
    )
