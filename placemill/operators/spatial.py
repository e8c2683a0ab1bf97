"""Self-join geographic points by distance without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.operators.joins import salted_join, skew_join
from placemill.sources.scratch import stage

EARTH_RADIUS_M = 6_371_000

# Earth-centred Cartesian coordinates of a point, in metres.
_AXES = {
    "x": f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{EARTH_RADIUS_M} * sin(radians(latitude))",
}
_HAVERSINE = """
    pow(sin(radians(there.latitude - here.latitude) / 2), 2)
    + cos(radians(here.latitude)) * cos(radians(there.latitude))
    * pow(sin(radians(there.longitude - here.longitude) / 2), 2)"""


def points_within(points_df: DataFrame, max_distance_m: int) -> DataFrame:
    """Return (here, there, metres) for all pairs within `max_distance_m`, including self-pairs.

    `points_df` is a materialised table with longitude and latitude; `here` and `there` are structs
    of its rows. Great-circle distances are rounded to whole metres before they are compared.

    Points are bucketed into a 3D grid with cells twice as wide as the search radius, so each point
    probes at most eight cells, and the poles and antimeridian need no special handling. Dense cells
    are salted across tasks. Aggregate the result directly to avoid shuffling the pairs.
    """
    radius = max_distance_m + 1
    row_struct = f"struct({', '.join(points_df.columns)})"
    indexed_df = points_df.selectExpr(
        f"{row_struct} AS there",
        *(f"floor({coord} / {2 * radius}) AS {axis}" for axis, coord in _AXES.items()),
    ).selectExpr("there", "struct(x, y, z) AS cube")
    probes_df = points_df
    for axis, coord in _AXES.items():
        bounds = (
            f"floor(({coord} + {offset}) / {2 * radius})"
            for offset in (-radius, radius)
        )
        probes_df = probes_df.withColumn(
            axis, F.expr(f"explode(sequence({', '.join(bounds)}))")
        )
    probes_df = probes_df.selectExpr(f"{row_struct} AS here", "struct(x, y, z) AS cube")

    cell_counts_df = stage(indexed_df.groupBy("cube").count())
    left_df, right_df = (
        skew_join(df, cell_counts_df, ["cube"], "inner")
        for df in (probes_df, indexed_df)
    )
    distance_sql = f"int({2 * EARTH_RADIUS_M} * asin(least(sqrt({_HAVERSINE}), 1)) + 0.5) AS metres"
    candidates_df = salted_join(left_df, right_df, "cube", "count", "there")
    return candidates_df.selectExpr("here", "there", distance_sql).where(
        f"metres <= {max_distance_m}"
    )
