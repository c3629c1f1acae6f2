"""Mine frequent itemsets by extending them one item at a time.

A branch represents the baskets that contain a frequent itemset (``prefix``) and share the same suffix
of higher items (``rest``). Counting the suffix items gives the frequent itemsets that are one item
larger; all other items are then pruned, and identical branches are merged. This is FP-growth
projection with tables in place of trees: Spark's ``FPGrowth`` keeps a tree that grows with the baskets
in a single task's memory, whereas these counts are partially aggregated in each task and can spill to disk.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    posexplode,
    size,
)

from tillbeat.sources.scratch import WorkingTables, materialize


def frequent_itemsets(basket_items: DataFrame, min_support_count: int) -> DataFrame:
    """Return every itemset found in at least ``min_support_count`` baskets, as sorted ``items`` and a ``baskets`` count.

    ``basket_items`` holds ``basket``, ``item`` rows, may contain duplicates, and is read twice. Infrequent items are
    dropped before grouping by basket, so no basket is larger than the total row count divided by ``min_support_count``.
    """
    with WorkingTables() as working_tables:
        candidate_items = working_tables.store(
            basket_items.groupBy("item")
            .count()
            .filter(col("count") >= min_support_count)
        )
        baskets = (
            basket_items.join(candidate_items, "item", "left_semi")
            .groupBy("basket")
            .agg(collect_set("item").alias("items"))
        )
        roots = baskets.selectExpr(
            "slice(items, 1, 0) AS prefix", "sort_array(items) AS rest", "1 AS baskets"
        )
        branches = working_tables.store(_merge_branches(roots))

        levels = [_frequent_extensions(branches, min_support_count)]
        while not branches.isEmpty():
            extended = _extend_prefixes(branches)
            levels.append(_frequent_extensions(extended, min_support_count))
            previous_branches, branches = branches, working_tables.store(
                _merge_branches(_prune_branches(extended, levels[-1]))
            )
            working_tables.discard(previous_branches)
    return reduce(DataFrame.union, levels).select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def _merge_branches(branches: DataFrame) -> DataFrame:
    return branches.groupBy("prefix", "rest").agg(F.sum("baskets").alias("baskets"))


def _frequent_extensions(branches: DataFrame, min_support_count: int) -> DataFrame:
    extended = branches.withColumn("item", explode("rest"))
    counts = extended.groupBy("prefix", "item").agg(F.sum("baskets").alias("baskets"))
    return materialize(counts.filter(col("baskets") >= min_support_count))


def _extend_prefixes(branches: DataFrame) -> DataFrame:
    """Emit one branch for each item in ``rest``, with that item appended to the prefix."""
    return branches.select("*", posexplode("rest").alias("position", "item")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        "baskets",
    )


def _prune_branches(branches: DataFrame, extensions: DataFrame) -> DataFrame:
    """Keep only the frequent extensions in each suffix and drop branches with fewer than two, which cannot grow further."""
    items_by_prefix = (
        extensions.groupBy("prefix")
        .agg(collect_list("item").alias("useful"))
        .filter("size(useful) > 1")
    )
    extendable = branches.filter("size(rest) > 1").join(items_by_prefix, "prefix")
    return extendable.withColumn("rest", array_intersect("rest", "useful")).filter(
        "size(rest) > 1"
    )
