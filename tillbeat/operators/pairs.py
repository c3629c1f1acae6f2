"""Expand matches between groups into pairs of their members, using tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

TILE_SIZE = 128


def expand_member_pairs(
    matches: DataFrame, members: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Expand matched groups into pairs with ``member`` < ``other_member``, keeping the columns of ``matches``.

    ``matches`` has one row per match, with ``group``, ``size``, ``other_group`` and ``other_size``; a group
    may match itself. ``members`` has ``group``, ``size`` and ``member``. Each group is split into tiles
    of about ``tile_size`` members, and the larger group of a match is expanded last, so pair
    generation for a very large group is spread across many tasks.
    """
    sides = struct("size", "group"), struct(
        col("other_size").alias("size"), col("other_group").alias("group")
    )
    pairs = matches.withColumns(
        {"_smaller": least(*sides), "_larger": greatest(*sides)}
    )
    member_tile = pmod(xxhash64("member"), ceil(col("size") / tile_size))
    # The join has a high fan-out. Fix the partition count so Spark does not coalesce based on input size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["_group", "_tile"]
    for side in ("_smaller", "_larger"):
        all_tiles = sequence(lit(0), ceil(col(f"{side}.size") / tile_size) - 1)
        exploded = pairs.withColumn("_group", col(f"{side}.group")).withColumn(
            "_tile", explode(all_tiles)
        )
        tiled_members = members.select(
            col("group").alias("_group"),
            member_tile.alias("_tile"),
            col("member").alias(side),
        )
        pairs = (
            exploded.drop(side)
            .repartition(num_partitions, *join_keys)
            .join(tiled_members.hint("merge"), join_keys)
            .drop(*join_keys)
        )
    return pairs.filter("group != other_group OR _smaller < _larger").select(
        *matches.columns,
        least("_smaller", "_larger").alias("member"),
        greatest("_smaller", "_larger").alias("other_member"),
    )
