import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm import sharding
from tillhouse.llm.sharding import assign_shards, assign_shards_in_order, write_shards


def brute_force_min_capacity(sizes, shards):
    """Return the minimum possible size of the largest shard by trying every split point."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[split] - prefix_sums[start],
                min_capacity(split, remaining_shards - 1),
            )
            for split in range(start, len(prefix_sums))
        )

    return min_capacity(0, shards)


def get_validated_shard_sizes(rows):
    """Assert that shard and slot numbers are contiguous, then return each shard's size in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize(
    "groups, shards, giant",
    [(150, 7, 0), (150, 12, 30_000), (5, 5, 0), (3, 8, 0), (20, 1, 0)],
)
def test_assign_shards_minimizes_max_shard_size(
    spark, as_if_large, monkeypatch, groups, shards, giant
):
    monkeypatch.setattr(sharding, "_GROUPS_EACH_SIDE", 3)
    rng = random.Random(groups)
    rows = [
        (f"{key:03}", "é" * int(rng.expovariate(1 / 100)))
        for key in range(groups)
        for _ in range(rng.randrange(1, 4))
    ]
    rows += [("070", "x" * 92)] * (giant // 100)
    keys, texts = zip(*rng.sample(rows, len(rows)))
    docs_df = create_documents_df(spark, texts, group=keys)
    sharded_rows = (
        assign_shards(docs_df, shards, F.col("group"))
        .orderBy("shard", "slot")
        .collect()
    )

    assert [(row.group, row.doc_id) for row in sharded_rows] == sorted(
        zip(keys, range(len(keys)))
    )
    assert len({(row.group, row.shard) for row in sharded_rows}) == groups
    group_sizes = [
        sum(len(text.encode()) + 8 for row_key, text in rows if row_key == key)
        for key in sorted(set(keys))
    ]
    assert max(
        get_validated_shard_sizes(sharded_rows).values()
    ) == brute_force_min_capacity(group_sizes, shards)
    assert len(get_validated_shard_sizes(sharded_rows)) == min(groups, shards)


def test_identical_texts_share_a_shard_regardless_of_ids_and_columns(spark):
    texts = [*EDGE_CASE_TEXTS * 3, "y" * 3_000_000]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1] * 12 + [2]).withColumn(
            "Shard", F.lit("old")
        )
    )
    sharded_table = assign_shards(docs_df, 4).toArrow()
    rows = sharded_table.to_pylist()
    assert (
        len(rows) == len(texts)
        and len(get_validated_shard_sizes(rows)) == 4
        and "Shard" not in sharded_table.column_names
    )
    assert all(row["size"] == len((row["text"] or "").encode()) + 8 for row in rows)
    assert len({(row["text"] or "", row["shard"]) for row in rows}) == len(
        {text or "" for text in texts}
    )
    assert_conflicting_columns_preserved(sharded_table)


def test_ordered_sharding_preserves_row_order_on_write(spark, tmp_path):
    ids = random.Random(0).sample(range(60), 60)
    write_shards(
        assign_shards_in_order(create_documents_df(spark, ["same"] * 60, ids), 6),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).orderBy(
        "_metadata.file_path", "_metadata.row_index"
    )
    expected = [(doc_id, *divmod(n, 10)) for n, doc_id in enumerate(ids)]
    assert [
        (row.doc_id, row.shard, row.slot) for row in written_df.collect()
    ] == expected


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
