"""Crime hotspots: grid cells with high report counts, grouped into connected regions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, min_by, shiftleft

from tillbeat.operators.components import with_component
from tillbeat.operators.skew import skew_join
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_table

CELL_METRES = 200
HOTSPOT_MEAN_MULTIPLIER = 2

# Adjacency is symmetric, so four of the eight neighbour offsets are enough to find every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _cell_id(offset_x: int = 0, offset_y: int = 0) -> Column:
    """Pack a cell's coordinates, plus an optional offset, into one integer id that sorts by x and then by y."""
    return shiftleft(col("cell_x") + offset_x, 32) + col("cell_y") + (offset_y + 2**31)


def find_hotspot_regions(
    crimes: DataFrame, cell_metres: int = CELL_METRES
) -> DataFrame:
    """Return each hot cell (at least twice the mean count) with its connected region of adjacent hot cells."""
    cells = materialize(
        crimes.filter("x_coord IS NOT NULL AND y_coord IS NOT NULL")
        .groupBy(
            [
                floor(col(f"{axis}_coord") / cell_metres).alias(f"cell_{axis}")
                for axis in "xy"
            ]
        )
        .agg(count("*").alias("crime_count"))
    )
    cell_count, crime_count = cells.agg(count("*"), F.sum("crime_count")).first()
    threshold = (
        -(-HOTSPOT_MEAN_MULTIPLIER * crime_count // cell_count) if cell_count else 0
    )
    nodes = cells.filter(col("crime_count") >= threshold).withColumn("node", _cell_id())

    neighbours = explode(
        array([_cell_id(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS])
    )
    edges = nodes.select("node", neighbours.alias("other")).join(
        nodes.selectExpr("node AS other"), "other", "left_semi"
    )
    labelled_cells = with_component(nodes, "node", edges)
    regions = labelled_cells.groupBy("component").agg(
        min_by("cell_x", "node").cast("int").alias("region_x"),
        min_by("cell_y", "node").cast("int").alias("region_y"),
        count("*").alias("region_cells"),
        F.sum("crime_count").alias("region_crimes"),
    )
    return skew_join(labelled_cells, regions, ["component"]).select(
        col("cell_x").cast("int"),
        col("cell_y").cast("int"),
        "crime_count",
        *regions.columns[1:],
    )


def crime_hotspot_regions(
    spark: SparkSession, data_dir: str, *, cell_metres: int = CELL_METRES
) -> DataFrame:
    """Report adjacent high-crime grid cells (200 metres by default), grouped into regions with their totals."""
    return find_hotspot_regions(read_table(spark, data_dir, "crimes"), cell_metres)
