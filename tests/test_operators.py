"""Test the general-purpose operators against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, sorted_rows
from tillhouse.folders import Folder
from tillhouse.operators import (
    OrderedGroups,
    lookup,
    materialize,
    narrowed,
    scratch_scope,
)
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.hierarchy import find_ancestor_paths
from tillhouse.operators.joins import BROADCAST_KEYS_SETTING
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.session import configured, new_shared_path


def create_df(spark, rows, *column_names):
    return spark.createDataFrame(
        pa.table([pa.array(column, pa.int64()) for column in zip(*rows)], column_names)
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: about a third of the rows have key 7, a sixth have a null key, and many values tie."""
    rng = random.Random(5)
    keys = [rng.choice([7, 7, None, *rng.sample(range(300), 3)]) for _ in range(1500)]
    rows = [(n, key, rng.choice([None, 1, 2, n, -n])) for n, key in enumerate(keys)]
    return create_df(spark, rows, "id", "key", "value")


class TestLookup:
    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    @pytest.mark.parametrize("key_type", ["bigint", "string"])
    def test_matches_standard_join(self, spark, skewed, how, key_type):
        df = skewed.select(F.col("key").cast(key_type), "id")
        lookup_df = create_df(
            spark, [(7, 1), (8, 2), (None, 3)], "key", "found"
        ).withColumn("key", F.col("key").cast(key_type))
        assert_same_rows(
            lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
        )

    def test_supports_null_safe_join(self, spark):
        df = create_df(spark, [(None,), (1,)], "key")
        lookup_df = create_df(spark, [(None, 3)], "key", "found")
        assert sorted_rows(lookup(df, lookup_df, "key", nulls_match=True)) == [
            (1, None),
            (None, 3),
        ]

    def test_uses_skew_join_between_aggregations_on_join_key(
        self, spark, as_if_large, capsys
    ):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        df = spark.range(60_000, numPartitions=8).withColumns(
            {"key": key, "value": F.xxhash64("id")}
        )
        min_values_df = df.groupBy("key").agg(F.min("value").alias("lowest"))
        low_threshold_conf = {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
        with configured(spark, low_threshold_conf):
            result_df = (
                lookup(df, min_values_df, "key")
                .groupBy("key")
                .agg(F.max(F.col("value") > F.col("lowest")))
            )
            result_df.collect()
        assert "skew=true" in get_query_plan(result_df, capsys)


def test_narrowed_filters_only_when_keys_fit_broadcast_limit(spark, skewed):
    batch_df = create_df(spark, [(3,), (3,), (None,)], "id")
    assert narrowed(skewed, batch_df, "id", size=3).count() == 1
    with configured(spark, {BROADCAST_KEYS_SETTING: "2"}):
        assert narrowed(skewed, batch_df, "id", size=3) is skewed


class TestOrderedGroups:
    @pytest.mark.parametrize("keys", [["key"], []])
    def test_with_previous_matches_window_lag(self, skewed, as_if_large, keys):
        window = Window.partitionBy(*keys).orderBy("value", "id")
        expected_df = skewed.withColumns(
            {f"previous_{name}": F.lag(name).over(window) for name in ("id", "value")}
        )
        actual_df = OrderedGroups(
            skewed, keys, ["value", "id"], carry=["id", "value"]
        ).with_previous()
        assert_same_rows(actual_df.select(*expected_df.columns), expected_df)

    @pytest.mark.parametrize("keys", [["key"], []])
    def test_running_totals_match_window_functions(self, skewed, as_if_large, keys):
        window = Window.partitionBy(*keys).orderBy("value", "id")
        expected_df = skewed.withColumns(
            {"rank": F.row_number().over(window), "sum": F.sum("id").over(window)}
        )
        actual_df = OrderedGroups(skewed, keys, ["value", "id"]).with_running_totals(
            rank=F.lit(1), sum="id"
        )
        assert_same_rows(actual_df, expected_df)

    def test_window_partition_size_is_bounded_for_skewed_keys(
        self, skewed, as_if_large
    ):
        sliced_df = OrderedGroups(
            skewed, ["key"], ["value", "id"], carry=["id"]
        ).with_previous()
        max_slice_size = (
            sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        )
        assert max_slice_size <= 3 * 16

    def test_attach_joins_lookup_rows_to_every_slice(self, spark, skewed, as_if_large):
        groups = OrderedGroups(skewed, ["key"], ["id"], carry=["id"])
        lookup_df = create_df(spark, [(7, 1), (8, 2), (None, 3)], "key", "found")
        expected_df = skewed.join(lookup_df, "key", "left")
        assert_same_rows(
            groups.attach(groups.with_previous(), lookup_df).select(
                *expected_df.columns
            ),
            expected_df,
        )

    def test_small_groups_use_single_shuffle(self, skewed, capsys):
        plan = get_query_plan(
            OrderedGroups(skewed, ["key"], ["id"], carry=["id"]).with_previous(), capsys
        )
        assert plan.count("Exchange") == 1


def test_exact_quantiles_match_numpy(skewed, as_if_large):
    probabilities = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    quantiles_df = exact_quantiles(skewed, ["key"], "value", probabilities)
    rows = [row for row in skewed.collect() if row.value is not None]
    assert quantiles_df.count() == len({row.key for row in rows})
    for key, *quantiles in quantiles_df.collect():
        values = [row.value for row in rows if row.key == key]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_ancestor_paths_have_no_depth_limit(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 70))]
    invalid_edges = [
        (100, 100),
        (200, 201),
        (201, 202),
        (202, 203),
        (203, 201),
        (300, 301),
        (301, 999),
    ]
    paths_df = find_ancestor_paths(
        create_df(spark, chain + invalid_edges, "id", "parent"), "id", "parent"
    )
    actual = {
        row.id: ([step.id for step in row.path], row.outcome)
        for row in paths_df.collect()
    }
    assert actual[69] == (list(range(69, -1, -1)), "rooted")
    assert actual[100] == ([100], "loop")
    assert actual[200] == ([200, 201, 202, 203], "loop")
    assert actual[203] == ([203, 201, 202], "loop")
    assert actual[300] == ([300, 301], "missing_parent")


def reference_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (-5, 2**40),
        (2**40, -5),
    ]
    labels_df = connected_components(create_df(spark, edges, "a", "b"))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in components_df.collect()) == reference_components(
        edges
    )


class TestBaskets:
    @pytest.fixture
    def baskets(self):
        """Return many small baskets, several large overlapping ones, and three copies of another large one."""
        rng = random.Random(3)
        small_baskets = [
            rng.sample(range(start, start + 6), 3)
            for start in rng.choices(range(0, 150, 5), k=120)
        ]
        large_baskets = [rng.sample(range(60), size) for size in (9, 9, 12, 15, 20, 45)]
        return small_baskets + large_baskets + [list(range(140, 170))] * 3

    @staticmethod
    def frequent(baskets, min_shared, min_share):
        item_support = Counter(item for basket in baskets for item in basket)
        pair_support = Counter(
            pair for basket in baskets for pair in combinations(sorted(basket), 2)
        )
        return sorted(
            (a, b, n)
            for (a, b), n in pair_support.items()
            if n >= max(min_shared, min_share * max(item_support[a], item_support[b]))
        )

    @staticmethod
    def members(spark, baskets):
        rows = [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        return create_df(
            spark, [*rows, *rows[:20], (None, 1), (1, None)], "basket", "item"
        )

    @pytest.mark.parametrize(
        "min_shared, min_share",
        [(1, Fraction(0)), (3, Fraction(0)), (2, Fraction(1, 2))],
    )
    def test_frequent_pairs_are_exact(self, spark, baskets, min_shared, min_share):
        actual_df = Baskets(
            self.members(spark, baskets), min_shared, min_share, tile_items=4
        ).frequent_pairs()
        assert sorted_rows(actual_df) == self.frequent(baskets, min_shared, min_share)

    @pytest.mark.parametrize("min_share", [Fraction(1, 10), Fraction(3, 5)])
    def test_connecting_pairs_preserve_components_with_fewer_edges(
        self, spark, baskets, min_share
    ):
        actual = sorted_rows(
            Baskets(
                self.members(spark, baskets), 2, min_share, tile_items=4
            ).connecting_pairs()
        )
        expected = [(a, b) for a, b, _ in self.frequent(baskets, 2, min_share)]
        assert reference_components(actual) == reference_components(expected)
        assert len(actual) < len(expected)

    def test_large_baskets_avoid_pair_explosion(self, spark):
        """Enumerating every item pair in both baskets would produce five billion rows."""
        large_baskets_df = spark.range(140_000).selectExpr(
            "id % 2 AS basket", "id div 2 AS item"
        )
        df = large_baskets_df.union(
            create_df(spark, [(2, 5), (2, 9)], "basket", "item")
        )
        assert sorted_rows(Baskets(df, 3).frequent_pairs()) == [(5, 9, 3)]
        assert Baskets(df, 2).connecting_pairs().count() == 70_000


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = new_shared_path(spark, "probe").rsplit("/", 1)[0].removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert all(Folder(spark, path).exists() for path in outer_files)
    assert not any(Folder(spark, path).exists() for path in scoped_files)
