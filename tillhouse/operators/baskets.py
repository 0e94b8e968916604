"""Exact frequent pair mining that avoids enumerating every pair in very large baskets.

Small baskets yield a bounded number of pairs per item, so their cost is linear. Large baskets are
pruned by prefix filtering (Bayardo, Ma and Srikant, WWW 2007): if two items share at least t
baskets, the smallest shared basket is not among the t - 1 largest of either item. Each item
therefore excludes that many of its largest baskets (`set_aside`) from candidate generation; they are
only probed to verify candidates from other baskets. The rest of each large basket is split into
tiles of bounded size and distributed across the cluster. No basket or frequent pair is dropped.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup

# Tile size, which limits how many items are paired within a single row.
TILE_ITEMS = 256

# Caps the list of excluded baskets per item. Excluding fewer baskets is slower but never changes a count.
_MAX_EXCLUDED_ITEMS = 64

_ENTRY_FIELDS = ("item", "support", "needed")


class Baskets:
    """Finds pairs of items that frequently occur in the same baskets.

    Args:
        rows: Two bigint columns, basket and item. Duplicates and rows containing nulls are ignored.
        min_support: Minimum number of baskets that a frequent pair must share.
        min_confidence: Minimum fraction of each item's baskets that must also contain the other item.

    Attributes:
        members: The distinct `basket` and `item` rows.
        support: Each `item` with its basket count, `support`.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_support: int,
        min_confidence: Fraction = Fraction(0),
        tile_items: int = TILE_ITEMS,
    ) -> None:
        if min_support < 1:
            raise ValueError("a pair must share at least one basket")
        self._tile_items = tile_items
        self.members = materialize(rows.toDF("basket", "item").dropna().distinct())
        self.support = self.members.groupBy("item").agg(F.count("*").alias("support"))

        count_for_confidence = F.expr(
            f"(support * {min_confidence.numerator} + {min_confidence.denominator - 1}) div {min_confidence.denominator}"
        )
        thresholds = self.support.filter(F.col("support") >= min_support).withColumn(
            "needed", F.greatest(F.lit(min_support), count_for_confidence)
        )
        entries = lookup(self.members, thresholds, "item", "inner")
        large_baskets = (
            self.members.groupBy("basket")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > tile_items)
        )
        large_baskets = materialize(large_baskets)
        if large_baskets.isEmpty():
            self._in_small, self._in_large = entries, None
        else:
            self._in_small = lookup(entries, large_baskets, "basket", "left_anti")
            self._in_large = materialize(
                lookup(entries, large_baskets, "basket", "inner")
            )

    def frequent_pairs(self) -> DataFrame:
        """Return each frequent pair (`item_a` < `item_b`) with its co-occurrence count, `shared`."""
        if self._in_large is None:
            pair_counts = _count_pairs(self._small_tiles())
        else:
            pair_counts = self._count_with_large(self._largest_baskets())
        return _filter_frequent_pairs(pair_counts)

    def connecting_pairs(self) -> DataFrame:
        """Return a subset of the frequent pairs (`item_a`, `item_b`) with the same connected components.

        Duplicates of a very large basket make every pair of its items frequent. To avoid listing them
        all, items with identical large baskets are grouped if those baskets alone meet their threshold.
        Each is linked only to the group's lowest-threshold item, which represents it in those baskets.
        """
        if self._in_large is None:
            return self.frequent_pairs().drop("shared")
        items = self._largest_baskets()
        is_groupable = F.size("largest").between(F.col("needed"), _MAX_EXCLUDED_ITEMS)
        representatives = (
            items.filter(is_groupable)
            .groupBy("largest")
            .agg(F.min_by("item", F.struct("needed", "item")).alias("leader"))
        )
        is_represented = is_groupable & (F.col("leader") != F.col("item"))
        items = lookup(items, representatives, "largest")
        excluded_baskets = F.when(is_represented, F.col("largest")).otherwise(
            F.col("set_aside")
        )
        pairs = _filter_frequent_pairs(
            self._count_with_large(items.withColumn("set_aside", excluded_baskets))
        )
        return pairs.drop("shared").union(
            items.filter(is_represented).select("leader", "item")
        )

    def _small_tiles(self) -> DataFrame:
        return (
            self._in_small.groupBy("basket")
            .agg(F.collect_list(F.struct(*_ENTRY_FIELDS)).alias("these"))
            .select(
                "these", F.col("these").alias("those"), F.lit(True).alias("mirrored")
            )
        )

    def _large_tiles(self, entries: DataFrame) -> DataFrame:
        num_chunks = F.ceil(F.col("size") / self._tile_items)
        chunks = entries.groupBy(
            "basket",
            num_chunks.alias("parts"),
            F.pmod(F.xxhash64("item"), num_chunks).alias("part"),
        ).agg(F.collect_list(F.struct(*_ENTRY_FIELDS)).alias("these"))
        tiles = lookup(
            chunks.withColumn(
                "other", F.explode(F.sequence("part", F.col("parts") - 1))
            ),
            chunks.select(
                "basket", F.col("part").alias("other"), F.col("these").alias("those")
            ),
            ["basket", "other"],
            "inner",
        )
        # Tiles are small but compute-heavy, so set an explicit partition count to prevent AQE coalescing.
        num_partitions = int(
            entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return tiles.repartition(num_partitions, "basket", "part", "other").select(
            "these", "those", (F.col("part") == F.col("other")).alias("mirrored")
        )

    def _largest_baskets(self) -> DataFrame:
        """For each item in a large basket, list its `largest` baskets (descending) and the excludable ones, `set_aside`."""
        size_rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        )
        sorted_baskets = F.sort_array(F.collect_list(F.struct("place", "basket")))[
            "basket"
        ]
        max_excluded = F.least(F.col("needed") - 1, F.lit(_MAX_EXCLUDED_ITEMS)).cast(
            "int"
        )
        return (
            self._in_large.withColumn("place", size_rank)
            .filter(F.col("place") <= _MAX_EXCLUDED_ITEMS + 1)
            .groupBy("item", "needed")
            .agg(sorted_baskets.alias("largest"))
            .withColumn("set_aside", F.slice("largest", 1, max_excluded))
        )

    def _count_with_large(self, items: DataFrame) -> DataFrame:
        exclusions = items.select("item", "set_aside")
        remaining_entries = lookup(self._in_large, exclusions, "item").filter(
            ~F.array_contains("set_aside", F.col("basket"))
        )
        candidates = _count_pairs(
            self._small_tiles().union(self._large_tiles(remaining_entries))
        )
        for side in "ab":
            candidates = lookup(
                candidates,
                exclusions.toDF(f"item_{side}", f"set_aside_{side}"),
                f"item_{side}",
            )
        # The union is null, leaving nothing to probe, unless each item is in at least one large basket.
        uncounted_baskets = F.array_union("set_aside_a", "set_aside_b")
        probes = candidates.filter(
            F.col("shared") + F.zeroifnull(F.array_size(uncounted_baskets))
            >= F.col("needed")
        ).select(
            "item_a",
            "item_b",
            "needed",
            "shared",
            F.explode_outer(uncounted_baskets).alias("basket"),
        )
        for side in "ab":
            membership = self._in_large.selectExpr(
                "basket", f"item AS item_{side}", f"true AS has_{side}"
            )
            probes = lookup(probes, membership, ["basket", f"item_{side}"])
        return probes.groupBy("item_a", "item_b", "needed").agg(
            (F.max("shared") + F.count_if(F.col("has_a") & F.col("has_b"))).alias(
                "shared"
            )
        )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count pair co-occurrences across tiles, pruning pairs where either item's support is below the threshold."""
    pair_threshold = F.greatest("this.needed", "that.needed")
    return (
        tiles.withColumn("this", F.explode("these"))
        .withColumn("that", F.explode("those"))
        .filter(~F.col("mirrored") | (F.col("this.item") < F.col("that.item")))
        .filter(F.least("this.support", "that.support") >= pair_threshold)
        .groupBy(
            F.least("this.item", "that.item").alias("item_a"),
            F.greatest("this.item", "that.item").alias("item_b"),
            pair_threshold.alias("needed"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _filter_frequent_pairs(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.filter(F.col("shared") >= F.col("needed")).drop("needed")
