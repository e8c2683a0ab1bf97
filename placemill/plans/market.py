"""Market statistics, aggregated over distinct places rather than saved rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemill.operators.picks import top_n_per_key
from placemill.plans.places import read_city_places
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.tables import read_table


def explode_categories(places: DataFrame, site: Site) -> DataFrame:
    """Return one row per place and distinct lowercase category, excluding places with no city."""
    categories = F.split(
        F.lower(F.coalesce("categories", F.lit(site.default_category))), ", "
    )
    places_with_city = places.where("city_id IS NOT NULL")
    return places_with_city.withColumn(
        "category", F.explode(F.array_distinct(categories))
    )


def city_summary(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count places and their non-null phones, ratings and average checks, per city and overall."""
    count_exprs = {
        "places": "count(*)",
        "saved_pages": "sum(page_count)",
        "with_phone": "count(phone)",
        "with_rating": "count(rating)",
        "with_check": "count(avg_check)",
    }
    places = read_city_places(spark, data_dir, site, "phone", "rating", "avg_check")
    by_city = places.groupBy("city_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        F.expr("sum(rating) AS rating_sum"),
    )
    scopes = """stack(2,
        if(city_name IS NULL, 'unknown', 'city'), if(city_name IS NULL, NULL, city_id), city_name,
        'all', NULL, NULL) AS (scope, city_id, city_name)"""
    cities = read_table(spark, data_dir, "cities")
    scoped = by_city.join(cities, "city_id", "full").selectExpr(
        scopes, *count_exprs, "rating_sum"
    )
    total_placeholder = spark.range(1).selectExpr("'all' AS scope")
    return (
        scoped.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("scope", "city_id", "city_name")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs),
            F.expr("try_divide(sum(rating_sum), sum(with_rating)) AS mean_rating"),
        )
    )


def category_stats(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute place count, mean rating, mean reviews and median check per city and category."""
    columns = "categories", "rating", "reviews", "avg_check"
    places = explode_categories(read_city_places(spark, data_dir, site, *columns), site)
    keys = ["city_id", "category"]

    # Compute the exact median from a histogram, so a group's task processes only one row per
    # distinct `avg_check`.
    histogram = places.groupBy(*keys, "avg_check").agg(
        F.expr("count(*) AS places"),
        F.expr("count(avg_check) AS bills"),
        F.expr("count(rating) AS ratings"),
        F.expr("sum(rating) AS rating_sum"),
        F.expr("count(reviews) AS reviewed"),
        F.expr("sum(CAST(reviews AS DOUBLE)) AS review_sum"),
    )
    group_window = Window.partitionBy(keys)
    window_cols = {
        "through": F.sum("bills").over(group_window.orderBy("avg_check")),
        "total": F.sum("bills").over(group_window),
    }
    is_median_bin = "total BETWEEN 2 * (through - bills) AND 2 * through"
    agg_exprs = [
        "sum(places) AS places",
        "try_divide(sum(rating_sum), sum(ratings)) AS mean_rating",
        "try_divide(sum(review_sum), sum(reviewed)) AS mean_reviews",
        f"avg(if({is_median_bin}, avg_check, NULL)) AS median_check",
    ]
    return histogram.withColumns(window_cols).groupBy(keys).agg(*map(F.expr, agg_exprs))


def top_places(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE, top: int = 10
) -> DataFrame:
    """Rank the top-rated places per city and category, breaking ties by highest review count."""
    places = read_city_places(
        spark, data_dir, site, "name", "categories", "rating", "reviews"
    )
    rated = explode_categories(places.where("rating IS NOT NULL"), site)
    order_by = [F.desc("rating"), F.desc_nulls_last("reviews"), "place_id"]
    return top_n_per_key(
        rated, ["city_id", "category"], order_by, top, "place_rank"
    ).select(
        "city_id", "category", "place_rank", "place_id", "name", "rating", "reviews"
    )
