"""Compare distributed operators with single-task or brute-force equivalents on skewed test data."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets, count_item_pairs
from tillhouse.operators.joins import join_lookup, broadcast_join, salted_join
from tillhouse.operators.ordering import rank_descending, with_position, with_tiles
from tillhouse.operators.statistics import with_median


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of rows share one value and the rest have ties and nulls."""
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "string(id) AS key",
        "nullif(id % 4, 3) AS part",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 <> 0 THEN pmod(hash(id), 40) - 10 END AS value",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(as_at_scale, how):
    df = make_skewed_df(as_at_scale, 600)
    lookup = as_at_scale.range(20).selectExpr("int(id) AS value", "id * 2 AS doubled")
    joined = join_lookup(df, lookup, ["value"], how)
    assert_same_rows(joined.toArrow(), df.join(lookup, "value", how).toArrow())


def test_salted_join_spreads_hot_key_across_partitions(as_at_scale):
    lookup = as_at_scale.range(20).selectExpr("int(id) AS value", "id AS payload")
    joined = join_lookup(make_skewed_df(as_at_scale, 6000), lookup, ["value"])
    partition_sizes = Counter(
        row.task for row in joined.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 6000 / 5


@pytest.mark.parametrize("within", [(), ("part",)])
def test_ranks_and_running_totals_match_window_functions(as_at_scale, within):
    df = make_skewed_df(as_at_scale, 500)
    rank_window = Window.partitionBy(*within).orderBy(F.desc_nulls_first("value"))
    position_window = rank_window.orderBy(F.desc_nulls_first("value"), "key")
    expected = df.withColumns(
        {
            "position": F.row_number().over(position_window),
            "rank": F.rank().over(rank_window),
            "running_total": F.zeroifnull(F.sum("value").over(position_window)),
        }
    )
    assert_same_rows(
        rank_descending(df, "value", "key", within).toArrow(), expected.toArrow()
    )


@pytest.mark.parametrize("count, tiles", [(0, 5), (3, 5), (11, 5), (503, 7)])
def test_tiles_match_ntile(as_at_scale, count, tiles):
    df = make_skewed_df(as_at_scale, count)
    ntile = F.ntile(tiles).over(Window.orderBy(F.asc_nulls_last("value"), "key"))
    actual = with_tiles(df, {"tile": F.col("value")}, "key", tiles)
    assert_same_rows(actual.toArrow(), df.withColumn("tile", ntile).toArrow())


def test_histogram_medians_are_exact(spark):
    df = make_skewed_df(spark, 90).withColumn("part", F.col("key") % 17)
    values_by_group = defaultdict(list)
    for row in df.where("value IS NOT NULL").collect():
        values_by_group[row.part].append(row.value)
    medians = with_median(
        df.groupBy("part", "value").count(), ["part"], "value", "count"
    )
    assert dict(medians.select("part", "median").collect()) == {
        group: statistics.median(values) for group, values in values_by_group.items()
    }


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    nodes = [f"n{i}" for i in range(1500)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:1000]
    hub = nodes[1000:1497]
    pair = nodes[1497:1499]
    loop = nodes[1499:]
    edges = [
        *pairwise(chain),
        *[(spoke, hub[0]) for spoke in hub[1:]],
        pair,
        pair[::-1],
        loop * 2,
    ]
    actual = defaultdict(list)
    components = connected_components(spark.createDataFrame(pd.DataFrame(edges)))
    for node, component in components.collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, [chain, hub, pair, loop])
    )


@pytest.mark.parametrize("small_basket", [1, 4, 100])
def test_itemsets_match_brute_force_for_any_basket_size_threshold(spark, small_basket):
    rng = random.Random(0)
    sizes = rng.choices([1, 2, 3, 5, 9, 14], weights=[3, 3, 3, 3, 2, 1], k=1200)
    baskets = [sorted(rng.sample("abcdefghijklmnop", size)) for size in sizes] + [
        ["a", "rare"]
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 5)
        for items in combinations(basket, size)
    )
    basket_items = pd.DataFrame(
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        columns=["basket", "product"],
    )
    actual = frequent_itemsets(
        spark.createDataFrame(basket_items), ["basket"], "product", 70, 4, small_basket
    )
    assert sorted((tuple(items), count) for items, count in actual.collect()) == sorted(
        (items, count) for items, count in counts.items() if count >= 70
    )


def test_large_baskets_generate_only_co_occurring_pairs(spark):
    rng = random.Random(0)
    baskets = [rng.sample(range(3000), 20) for _ in range(1500)] + [
        rng.sample(range(3000), 300)
    ]
    baskets_df = spark.createDataFrame(
        pd.DataFrame({"basket": range(1501), "members": baskets})
    )
    singletons_df = spark.range(1, 3000).select(F.array("id").alias("items"))
    actual = (
        count_item_pairs(baskets_df, ["basket"], singletons_df, broadcast_join)
        .toArrow()
        .to_pydict()
    )
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted({*basket} - {0}), 2)
    )
    assert len(actual["items"]) == len(expected)
    assert dict(zip(map(tuple, actual["items"]), actual["in_large"])) == expected


def test_positions_match_row_number_when_group_spans_partitions(as_at_scale):
    df = as_at_scale.range(900).selectExpr(
        "if(id % 3 = 0, 'rare', NULL) AS kind", "-id AS rank"
    )
    row_number = F.row_number().over(Window.partitionBy("kind").orderBy("rank"))
    numbered = with_position(df, ["rank"], within=["kind"]).withColumn(
        "expected", row_number
    )
    assert numbered.where("position = expected").count() == 900


def test_salted_join_supports_dotted_names_and_map_columns(spark):
    df = spark.range(100).selectExpr(
        "id % 2 AS key", "id AS `a.b`", "map(id, id) AS tags"
    )
    assert (
        salted_join(df, spark.range(1).toDF("key"), ["key"], "left_anti").count() == 50
    )
