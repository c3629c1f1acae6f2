"""Find the exact top co-occurring items for each item, for baskets of any size.

A small basket yields a bounded number of pairs per item, which are counted in the task that generates
them. A large basket is never expanded into all its item pairs. Items that occur in exactly the same
large baskets are equivalent: they have the same large-basket count with any other item. Large baskets
are therefore counted between equivalence groups, and only the lowest few ids of each group can reach
the top ranks on that count alone. One basket with a million otherwise rare items is thus a single group.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillbeat.operators.pairs import expand_member_pairs
from tillbeat.operators.ranking import limit_per_group
from tillbeat.operators.skew import Crowding, skew_join
from tillbeat.sources.scratch import materialize

LARGE_BASKET_THRESHOLD = 256


@dataclass(frozen=True)
class Baskets:
    """Small baskets (``short``) as sorted ``items`` arrays, and large ones (``long``) as distinct ``basket``, ``item`` rows."""

    short: DataFrame
    long: DataFrame
    count: int

    @classmethod
    def gather(
        cls, basket_items: DataFrame, size_threshold: int = LARGE_BASKET_THRESHOLD
    ) -> "Baskets":
        """Build baskets from ``basket``, ``item`` rows, which may contain duplicates and are read several times.

        ``size_threshold`` is the maximum row count of a small basket. It affects the counting strategy, never the result.
        """
        large_ids = materialize(
            basket_items.groupBy("basket")
            .count()
            .filter(col("count") > size_threshold)
            .drop("count")
        )
        small_basket_items = basket_items
        large_basket_items = basket_items.limit(0)
        if large_count := large_ids.count():
            key_skew = Crowding.measure(basket_items, ["basket"])
            small_basket_items = key_skew.join(
                basket_items, large_ids, ["basket"], "left_anti"
            )
            large_basket_items = materialize(
                key_skew.join(
                    basket_items, large_ids, ["basket"], "left_semi"
                ).distinct()
            )
        small_baskets = small_basket_items.groupBy("basket").agg(
            sort_array(collect_set("item")).alias("items")
        )
        small_baskets = materialize(small_baskets.select("items"))
        return cls(
            small_baskets, large_basket_items, small_baskets.count() + large_count
        )

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        occurrences = self.short.select(explode("items").alias("item")).union(
            self.long.select("item")
        )
        return occurrences.groupBy("item").agg(F.count("*").alias("baskets"))

    def top_partners(self, n: int) -> DataFrame:
        """Return each item's top ``n`` pairs as ``item``, ``partner``, ``together`` and ``place``; ties go to the lower id."""
        counts = _count_small_basket_pairs(self.short)
        if not self.long.isEmpty():
            counts = _add_large_basket_counts(counts, self.long, n)
        return limit_per_group(counts, ["item"], "together", n, tie_break="partner")


def _count_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    preceding_items = F.slice("items", 1, col("pos"))
    counts = (
        baskets.select("items", posexplode("items").alias("pos", "item"))
        .select("item", explode(preceding_items).alias("partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias("together"))
    )
    return _symmetrize_pairs(counts, "item", "partner")


def _symmetrize_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    swapped = struct(col(right).alias(left), col(left).alias(right))
    other_cols = [column for column in pairs.columns if column not in (left, right)]
    return pairs.select(inline(array(struct(left, right), swapped)), *other_cols)


def _group_equivalent_items(basket_items: DataFrame) -> DataFrame:
    """Map each item to the lowest item (``twin``) with the same set of baskets, compared by a 128-bit digest."""
    digest = [
        bit_xor(xxhash64(lit(seed), "basket")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    signature_cols = ["baskets", "digest_1", "digest_2"]
    signatures = materialize(
        basket_items.groupBy("item").agg(F.count("*").alias("baskets"), *digest)
    )
    groups = signatures.groupBy(*signature_cols).agg(F.min("item").alias("twin"))
    return materialize(
        skew_join(signatures, groups, signature_cols).select("item", "twin", "baskets")
    )


def _count_group_pairs(basket_items: DataFrame, groups: DataFrame) -> DataFrame:
    """Count the baskets shared by each pair of groups (``twin``, ``partner_twin``), including self-pairs."""
    representatives = groups.filter("item = twin")
    members = skew_join(
        basket_items, representatives, ["item"], "left_semi"
    ).selectExpr("basket AS group", "item AS member")
    members = materialize(members)
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    basket_self_pairs = sizes.selectExpr(
        "*", "group AS other_group", "size AS other_size"
    )
    cross_group_counts = (
        expand_member_pairs(basket_self_pairs, skew_join(members, sizes, ["group"]))
        .groupBy(col("member").alias("twin"), col("other_member").alias("partner_twin"))
        .agg(F.count("*").alias("baskets"))
    )
    within_group_counts = representatives.selectExpr(
        "twin", "twin AS partner_twin", "baskets"
    )
    return materialize(
        _symmetrize_pairs(cross_group_counts, "twin", "partner_twin").unionByName(
            within_group_counts
        )
    )


def _add_large_basket_counts(
    small_basket_counts: DataFrame, large_basket_items: DataFrame, n: int
) -> DataFrame:
    """Return total counts for the small-basket pairs and for any other pair that can reach the top ``n``."""
    groups = _group_equivalent_items(large_basket_items)
    group_pair_counts = _count_group_pairs(large_basket_items, groups)
    item_groups = groups.select("item", "twin")
    partner_groups = item_groups.toDF("partner", "partner_twin")

    # Keep n + 1 rows, because an item may itself be among its group's top partners.
    lowest_ids = limit_per_group(
        partner_groups, ["partner_twin"], "partner_twin", n + 1, "partner"
    ).drop("place")
    top_per_group = limit_per_group(
        group_pair_counts.join(lowest_ids, "partner_twin"),
        ["twin"],
        "baskets",
        n + 1,
        "partner",
    )
    large_basket_pairs = skew_join(
        item_groups, top_per_group.select("twin", "partner"), ["twin"]
    ).filter("item != partner")

    candidates = materialize(
        small_basket_counts.unionByName(
            large_basket_pairs.select("item", "partner", lit(0).alias("together"))
        )
        .groupBy("item", "partner")
        .agg(F.sum("together").alias("together"))
        .join(item_groups, "item", "left")
        .join(partner_groups, "partner", "left")
    )
    return skew_join(
        candidates, group_pair_counts, ["twin", "partner_twin"], "left"
    ).select(
        "item",
        "partner",
        (col("together") + coalesce("baskets", lit(0))).alias("together"),
    )
