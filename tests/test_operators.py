"""Test the operators against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    spark_partition_id,
    xxhash64,
)

from tests.helpers import row_multiset, make_df, collect_rows
from tillbeat.operators.components import connected_components
from tillbeat.operators.cooccurrence import Baskets
from tillbeat.operators.itemsets import frequent_itemsets
from tillbeat.operators.membership import (
    build_bitmap,
    build_bloom_filter,
    filter_definitely_absent,
    bloom_size_if_smaller,
    filter_not_in_bitmaps,
)
from tillbeat.operators.near_text import find_one_edit_pairs
from tillbeat.operators.ordered import Bands
from tillbeat.operators.pairs import expand_member_pairs
from tillbeat.operators.ranking import limit_per_group, top_n_overall, top_n_per_group
from tillbeat.operators.skew import Crowding, skew_join
from tillbeat.operators.spans import merge_spans
from tillbeat.sources.scratch import materialize


@pytest.fixture(scope="module")
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def rows_per_task(df):
    return [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


def test_ranking_methods_handle_ties_differently(spark):
    df = make_df(
        spark,
        zip("ggggg", "abcde", [9, 9, 7, 7, 1]),
        "g string, name string, score int",
    )

    def collect_names(top_df):
        return "".join(sorted(row[1] for row in collect_rows(top_df)))

    assert collect_names(top_n_per_group(df, ["g"], "score", 2, "rank")) == "ab"
    assert collect_names(top_n_per_group(df, ["g"], "score", 2, "dense_rank")) == "abcd"
    assert collect_names(limit_per_group(df, ["g"], "score", 3, "name")) == "abc"
    assert collect_names(top_n_overall(df, "score", 1, "name")) == "a"
    with pytest.raises(ValueError, match="at least 1"):
        top_n_per_group(df, ["g"], "score", 0, "rank")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    join_key = expr(
        "CASE id % 5 WHEN 0 THEN 4 WHEN 1 THEN 7 WHEN 2 THEN NULL ELSE id END"
    )
    df = spark.range(30_000).withColumn("key", join_key)
    lookup = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    assert len(Crowding.measure(df, ["key"]).pieces) == 3
    assert row_multiset(skew_join(df, lookup, ["key"], how)) == row_multiset(
        df.join(lookup, "key", how)
    )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_skew_join_distributes_hot_key_across_tasks(many_tasks, payload):
    ids = many_tasks.range(90_000, numPartitions=32)
    df = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", f"{payload} AS payload")
    partition_sizes = rows_per_task(
        skew_join(df, ids.toDF("key").hint("merge"), ["key"])
    )
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000


@pytest.mark.parametrize(
    ("row_count", "partitions", "tasks"),
    [
        (1_000, 8, 1),
        (1_200_000, 2, 3),
        (3_600_000, 2, 8),
        (1_200_000, 16, 16),
        (600_000, 1_000, 12),
    ],
)
def test_partition_count_scales_with_row_count(spark, row_count, partitions, tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = session.range(row_count).selectExpr("id DIV 3 AS key")
    partition_sizes = rows_per_task(Crowding.measure(df, ["key"]).gathered(df, ["key"]))
    assert (sum(partition_sizes), len(partition_sizes)) == (row_count, tasks)
    assert max(partition_sizes) < 500_000


@pytest.mark.parametrize("bands", [1, 2, 7, 500])
def test_banded_running_sum_lag_and_lead_match_brute_force(spark, bands):
    rng = random.Random(bands)
    positions = [*range(300), *range(2**62, 2**62 + 20)]
    rows = [
        (rng.choice("aaabc"), position, rng.choice([None, None, rng.randrange(-5, 9)]))
        for position in positions
    ]
    expected = []
    for key, position, _ in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        expected.append(
            (
                position,
                sum(preceding),
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
        )

    df = make_df(spark, rows, "key string, position bigint, value int")
    boundaries = sorted(
        {float(positions[len(positions) * band // bands]) for band in range(1, bands)}
    )
    result = Bands(["key"], "position", col("key") != "c", boundaries).along(
        df, sum_before={"s": "value"}, previous={"p": "value"}, following={"f": "value"}
    )
    assert row_multiset(result.select("position", "s", "p", "f")) == row_multiset(
        expected
    )


def test_banded_window_distributes_hot_key_across_tasks(many_tasks):
    df = many_tasks.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "nullif(id, 0) AS position", "1 AS one"
    )
    result = Bands.where_crowded(df, ["key"], "position").along(
        df, sum_before={"earlier": "one"}
    )
    assert result.filter(
        "earlier != if(key = 0, coalesce(position, 0) / 3, 0)"
    ).isEmpty()
    assert max(rows_per_task(result.filter("earlier >= 0"))) < 9_000
    assert not Bands.where_crowded(df.filter("key > 0"), ["key"], "position").limits


def test_merge_spans_handles_nested_intervals(spark):
    spans = [
        (1, 0, 50, 1),
        (1, 5, 6, 1),
        (1, 53, 53, 1),
        (1, 53, 53, 1),
        (1, 57, 57, 1),
        (2, 55, 55, 1),
    ]
    merged = merge_spans(
        make_df(spark, spans, "k int, a int, b int, n int"),
        "k",
        "a",
        "b",
        max_gap=3,
        sums=["n"],
    )
    assert row_multiset(merged) == row_multiset(
        [(1, 0, 53, 4), (1, 57, 57, 1), (2, 55, 55, 1)]
    )


@pytest.mark.parametrize("batch_rows", [1, 10_000], ids=["many chunks", "one chunk"])
def test_connected_components_on_chain_star_and_random_graphs(spark, batch_rows):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(600)] + [(-1, -n) for n in range(2, 5000)]
    edges += [(7000, 7000), (-(2**63), 2**63 - 1)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1400, 1800)) for _ in range(400)
    ]
    expected = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b and expected[a] is not expected[b]:
            larger, smaller = sorted((expected[a], expected[b]), key=len, reverse=True)
            larger |= smaller
            expected.update(dict.fromkeys(smaller, larger))

    actual = defaultdict(list)
    labels = connected_components(
        make_df(spark, edges, "node bigint, other bigint"), chunk_links=50 * batch_rows
    )
    for node, component in collect_rows(labels):
        actual[component].append(node)
    assert sum(map(len, actual.values())) == len(expected)
    assert all(set(nodes) == expected[component] for component, nodes in actual.items())


def test_member_pairs_are_complete_across_tiles(spark):
    groups = {1: range(10), 2: range(10, 13), 3: range(13, 14)}
    members = [
        (group, len(ids), member) for group, ids in groups.items() for member in ids
    ]
    matches = [
        (a, len(groups[a]), b, len(groups[b]))
        for a, b in [(1, 1), (1, 2), (3, 1), (3, 3)]
    ]
    pairs = expand_member_pairs(
        make_df(spark, matches, "group int, size int, other_group int, other_size int"),
        make_df(spark, members, "group int, size int, member int"),
        tile_size=2,
    )
    expected = [
        *combinations(groups[1], 2),
        *product(groups[1], groups[2]),
        *product(groups[1], groups[3]),
    ]
    assert row_multiset(pairs.select("member", "other_member")) == row_multiset(
        expected
    )


def test_pair_expansion_distributes_large_group_across_tasks(spark):
    members = spark.range(3000, numPartitions=1).selectExpr(
        "1 AS group", "3000 AS size", "id AS member"
    )
    matches = make_df(
        spark,
        [(1, 3000, 1, 3000)],
        "group int, size int, other_group int, other_size int",
    )
    partition_sizes = rows_per_task(expand_member_pairs(matches, materialize(members)))
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_one_edit_pairs_match_brute_force_across_lengths_and_block_boundaries(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return len(longer) == len(shorter) + 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    rng = random.Random(2)
    texts = {""}
    for length in (1, 2, 5, 7, 8, 9, 63, 64, 65, 80, 81, 128, 129, 700):
        base = "".join(rng.choices("aab𝒜é", k=length))
        for pos in {0, 7, 8, length // 2, 63, 64, length - 1, length}:
            texts |= {
                base,
                base[:pos] + base[pos + 1 :],
                base[:pos] + "Z" + base[pos:],
                base[:pos] + "𝒵" + base[pos + 1 :],
            }
    rows = [
        (key, "here" if key % 7 else "there", text)
        for key, text in enumerate(sorted(texts))
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]

    pairs = find_one_edit_pairs(
        make_df(spark, rows, "key int, scope string, text string"),
        "key",
        "scope",
        "text",
    )
    assert row_multiset(
        pairs.select(least("key", "other_key"), greatest("key", "other_key"))
    ) == row_multiset(expected)


def make_basket_items_df(spark, baskets):
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    return make_df(spark, rows, "basket bigint, item bigint")


def brute_force_cooccurrences(baskets, n):
    cooccurrences = defaultdict(Counter)
    for items in baskets:
        for item, partner in permutations(items, 2):
            cooccurrences[item][partner] += 1
    return [
        (item, partner, counts[partner], rank)
        for item, counts in cooccurrences.items()
        for rank, partner in enumerate(
            sorted(counts, key=lambda p: (-counts[p], p))[:n], 1
        )
    ]


@pytest.mark.parametrize("long_basket", [1, 6, 1000])
def test_top_partners_are_independent_of_long_basket_threshold(spark, long_basket):
    rng = random.Random(4)
    baskets = [rng.sample(range(120), rng.choice([1, 2, 3, 5])) for _ in range(200)]
    baskets += [rng.sample(range(60, 200), 50) for _ in range(3)] + [
        range(190, 230)
    ] * 2
    basket_items = make_basket_items_df(spark, baskets)
    result = Baskets.gather(
        basket_items.union(basket_items.filter("basket < 50")), long_basket
    ).top_partners(3)
    assert row_multiset(
        result.select("item", "partner", "together", "place")
    ) == row_multiset(brute_force_cooccurrences(baskets, 3))


def test_top_partners_avoids_pair_explosion_on_large_basket(spark):
    basket_items = spark.range(100_000).selectExpr("1L AS basket", "id AS item")
    partner_counts = dict(
        collect_rows(
            Baskets.gather(basket_items).top_partners(2).groupBy("partner").count()
        )
    )
    assert partner_counts == {0: 99_999, 1: 99_999, 2: 2}


@pytest.mark.parametrize("min_baskets", [1, 4, 1000])
def test_frequent_itemsets_match_brute_force(spark, min_baskets):
    rng = random.Random(6)
    baskets = [
        rng.choices([-(2**63), *range(-3, 12), 2**40], k=rng.choice([1, 2, 3, 6]))
        for _ in range(200)
    ]
    baskets += [[*range(5, 12), extra] for extra in range(4)]
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(1, 9)
        for subset in combinations(sorted(set(items)), size)
    )
    actual = collect_rows(
        frequent_itemsets(make_basket_items_df(spark, baskets), min_baskets)
    )
    assert row_multiset(
        [(tuple(items), count) for items, count in actual]
    ) == row_multiset(
        [
            (subset, count)
            for subset, count in support_counts.items()
            if count >= min_baskets
        ]
    )


def test_bitmap_membership_is_exact(spark):
    ids = [
        *range(-200, 200),
        -(2**63),
        -(2**63) + 63,
        2**63 - 1,
        2**63 - 64,
        2**32,
        2**38,
    ]
    first, second = (
        build_bitmap(make_df(spark, zip(subset), "id bigint"), "id")
        for subset in (ids[::2], ids[::3])
    )
    absent = filter_not_in_bitmaps(
        make_df(spark, zip(ids), "id bigint"), "id", first.union(second)
    )
    assert row_multiset(absent) == row_multiset(
        list(zip({*ids} - {*ids[::2], *ids[::3]}))
    )


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    ids = spark.range(200_000).select("id", xxhash64("id").alias("key"))
    present = ids.filter("id < 100000")
    num_words = bloom_size_if_smaller(present, "key")
    absent = filter_definitely_absent(
        ids, "key", build_bloom_filter(present, "key", num_words), num_words
    )
    min_absent_id, absent_count = absent.agg(F.min("id"), F.count("*")).first()
    assert min_absent_id >= 100_000 and absent_count > 99_000
    assert num_words < 40_000
