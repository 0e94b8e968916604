"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents with identical shingle sets are linked to their representative, the one with the smallest id.
2. The distinct sets are banded by size, and each band is bucketed into tiles by shared signatures. Two similar
   sets always share a tile; a set with no shared signatures is assigned to none.
3. Within a tile, bitmap upper bounds on the overlap prune candidate pairs, and the rest are intersected exactly.

A large tile is split into blocks for separate tasks. For grouping, connected components are first computed within
each block; cross-block comparisons are then limited to pairs with a set outside the tile's largest component.
The work for a large cluster of near-duplicates is thus linear in its size, and no link between components is lost.

Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width is a single
shingle. Null and blank texts, and rows with a null id, are never linked. Rows that share an id are treated as
one document, which can be linked through any of its texts.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    iter_block_slices,
    changes,
    make_list_array,
    map_text_blocks,
    make_struct_array,
)
from tillhouse.llm.corpus import (
    PassthroughColumns,
    filter_by_ids,
    select_exact_columns,
    materialize_and_cleanup,
    materialize_job,
)
from tillhouse.llm.shingle_sets import BAND_MASK, ShingleSets, SizeBands, Tile
from tillhouse.operators import lookup
from tillhouse.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
BLOCK_SHINGLES = 400_000

# Fixed per-member overhead added to the shingle count, so that blocks of tiny sets are bounded too.
_MEMBER_LOAD = 100
# Target members per block when splitting a large tile. Splitting is cheap as long as all members end up connected.
_BLOCK_MEMBERS = 64
# One in this many members is replicated to a second block of its tile, to connect components across blocks.
_VISITOR_RATE = 8

_PROFILE_SCHEMA = """struct<
    n_shingles: long, digest: struct<high: long, low: long>,
    bands: array<struct<band: long, fewest: long>>, signatures: array<long>>"""

# _Links is (tile member, matching members, similarities); a _LinkSearch yields these for a tile.
_Links = tuple[int, np.ndarray, np.ndarray]
_LinkSearch = Callable[[Tile, np.ndarray], Iterator[_Links]]


class JaccardJoin:
    """A self-join linking documents whose `width`-word shingle sets have a similarity of at least `threshold`.

    The constructor scans the documents once and materializes their set sizes, exact duplicates and tile assignments.

    Args:
        block_shingles: Approximate maximum number of shingles per block of a tile. Does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY_THRESHOLD,
        block_shingles: int = BLOCK_SHINGLES,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies above 0 and at most at 1"
            )
        self._spark = docs.sparkSession
        self._width = width
        self._block_shingles = block_shingles
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._docs = select_exact_columns(docs, "doc_id", "text")

        profile = map_text_blocks(
            "text",
            partial(_profiles, width=width, bands=SizeBands(self._threshold)),
            _PROFILE_SCHEMA,
        )
        self._profiles = materialize_and_cleanup(
            self._docs.select("doc_id", profile.alias("profile")).select(
                "doc_id", "profile.*"
            )
        )
        valid_profiles = self._profiles.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        self._copies = materialize_and_cleanup(_copies(valid_profiles))
        self._members = materialize_job(
            self._spark,
            lambda: _members(filter_by_ids(valid_profiles, self._copies, keep=False)),
        )

    def pairs(self) -> DataFrame:
        """Return `doc_id`, the smaller `other_id` and their `jaccard` for every similar pair of distinct sets.

        An exact duplicate appears only once, paired with its representative.
        """
        singletons = self._members.withColumns(
            {"label": F.col("doc_id"), "settled": F.lit(False)}
        )
        return (
            self._compare(self._across_blocks(singletons), _find_all_links)
            .distinct()
            .unionByName(self._copies)
        )

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
        labels = materialize_job(self._spark, self._labels).toDF("doc_id", "component")
        min_ids = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        return lookup(
            self._profiles, lookup(labels, min_ids, "component"), "doc_id"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def _labels(self) -> DataFrame:
        block_count = F.greatest(
            self._blocks_for(F.lit(True)), F.ceil(F.count("*") / _BLOCK_MEMBERS)
        )
        hub = F.max(F.struct("company", "doc_id"))["doc_id"]
        tiles = self._members.groupBy("tile").agg(block_count, F.count("*"), hub)
        tiles = materialize_and_cleanup(
            tiles.toDF("tile", "blocks", "members", "hub").filter("members > 1")
        )
        links = self._compare(
            _build_block_cells(self._members, tiles), _find_spanning_links
        )
        labels = connected_components(
            links.unionByName(self._copies).select("doc_id", "other_id")
        )
        split_tiles = tiles.filter("blocks > 1")
        if split_tiles.isEmpty():
            return labels

        labels = materialize_and_cleanup(labels)
        cells = materialize_and_cleanup(
            self._across_blocks(
                _with_labels(
                    lookup(self._members, split_tiles, "tile", "left_semi"), labels
                )
            )
        )
        if cells.isEmpty():
            return labels
        merges = materialize_and_cleanup(
            connected_components(
                self._compare(cells, _find_spanning_links).select("doc_id", "other_id")
            )
        )
        relabelled = lookup(labels, merges.toDF("component", "into"), "component")
        newly_linked = merges.join(labels, "node", "left_anti")
        return relabelled.select(
            "node", F.coalesce("into", "component").alias("component")
        ).union(newly_linked)

    def _blocks_for(self, condition: Column) -> Column:
        load = F.sum(F.when(condition, F.col("n_shingles") + _MEMBER_LOAD).otherwise(0))
        return F.ceil(load / self._block_shingles)

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Build one cell per block pair, so that any two members of a tile share a cell unless both are `settled`."""
        settled = F.col("settled")
        unsettled_blocks = F.col("open")
        all_blocks = F.col("open") + F.col("closed")
        # Unsettled members are replicated to every settled block, so size those blocks to hold at least as many members.
        blocks_by_count = F.ceil(
            F.count_if(settled)
            / F.greatest(F.count_if(~settled), F.lit(_BLOCK_MEMBERS))
        )
        tiles = members.groupBy("tile").agg(
            self._blocks_for(~settled).alias("open"),
            F.greatest(self._blocks_for(settled), blocks_by_count).alias("closed"),
        )
        member_hash = F.xxhash64("tile", "doc_id")
        own_block = F.when(
            settled, unsettled_blocks + F.pmod(member_hash, "closed")
        ).otherwise(F.pmod(member_hash, unsettled_blocks))
        other_blocks = F.sequence(
            F.lit(0), F.when(settled, unsettled_blocks).otherwise(all_blocks) - 1
        )
        cell = F.xxhash64(
            "tile", F.least(own_block, "other"), F.greatest(own_block, "other")
        )
        tile_members = lookup(
            members, tiles.filter(unsettled_blocks > 0), "tile", "inner"
        )
        return tile_members.withColumn("other", F.explode(other_blocks)).select(
            cell.alias("cell"), "doc_id", "label"
        )

    def _compare(self, cells: DataFrame, search: _LinkSearch) -> DataFrame:
        """Find links between the labels in each cell. Only the texts of tile members are shuffled."""
        texts = (
            filter_by_ids(self._docs, self._members, keep=True)
            .groupBy("doc_id")
            .agg(F.collect_set("text"))
        )
        compare = partial(
            _find_links, width=self._width, threshold=self._threshold, search=search
        )
        return (
            lookup(cells, texts.toDF("doc_id", "texts"), "doc_id", "inner")
            .select(
                "cell", F.col("label").cast("long"), F.explode("texts").alias("text")
            )
            .repartition("cell")
            .sortWithinPartitions("cell", "label")
            .mapInArrow(compare, "doc_id long, other_id long, jaccard double")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each `JaccardJoin` group unchanged.

    Unlinked rows are kept. Rows with the same id and text are reduced to one.
    """
    groups = materialize_job(
        docs.sparkSession, lambda: JaccardJoin(docs, width, threshold).groups()
    )
    is_representative = F.col("doc_id") == F.col("component_id")
    id_counts = (
        groups.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialize_and_cleanup(
        id_counts.filter(~is_representative | (F.col("count") > 1))
    )

    passthrough = PassthroughColumns(docs, "doc_id", "text")
    deduped = filter_by_ids(passthrough.rows, duplicates, keep=False)
    repeated_ids = duplicates.filter(is_representative)
    if not repeated_ids.isEmpty():
        deduped = deduped.unionByName(
            filter_by_ids(passthrough.rows, repeated_ids, keep=True).dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return passthrough.restore(deduped)


def _profiles(texts: pa.Array, width: int, bands: SizeBands) -> pa.Array:
    sets = ShingleSets(texts, width)
    high, low = sets.digests()
    members, band, min_shared = bands.memberships(sets.sizes)
    set_indices, signatures = bands.signatures(sets, members, band)
    return make_struct_array(
        n_shingles=sets.sizes,
        digest=make_struct_array(high=high, low=low),
        bands=make_list_array(
            np.bincount(members, minlength=len(texts)),
            make_struct_array(band=band, fewest=min_shared),
        ),
        signatures=make_list_array(
            np.bincount(set_indices, minlength=len(texts)), signatures
        ),
    )


def _copies(profiles: DataFrame) -> DataFrame:
    digests = profiles.select("doc_id", "digest.*")
    id_ranges = digests.groupBy("high", "low").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    return (
        lookup(
            digests, id_ranges.filter("other_id < last_id"), ["high", "low"], "inner"
        )
        .filter("doc_id > other_id")
        .select("doc_id", "other_id", F.lit(1.0).alias("jaccard"))
    )


def _members(profiles: DataFrame) -> DataFrame:
    """Assign sets to tiles, returning `tile`, `doc_id`, `n_shingles` and `company` (total shared-signature frequency).

    Uses prefix filtering: similar sets share at least `fewest` signatures, so the rarest of those is never among
    either set's `fewest - 1` most frequent. Dropping these keeps boilerplate from forming tiles. A tile is keyed by
    band and the smallest id with a signature, so the many signatures that two near-duplicates share map to one tile.
    """
    signatures = profiles.select("doc_id", F.explode("signatures").alias("signature"))
    frequencies = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    shared = (
        lookup(
            signatures,
            materialize_and_cleanup(frequencies.filter("holders > 1")),
            "signature",
            "inner",
        )
        .groupBy("doc_id", F.col("signature").bitwiseAND(BAND_MASK).alias("band"))
        .agg(
            F.sort_array(F.collect_set(F.struct("holders", "signature", "first")))[
                "first"
            ].alias("firsts"),
            F.sum("holders").alias("company"),
        )
    )
    prefix = F.slice(
        "firsts", 1, F.greatest(F.size("firsts") - F.col("fewest") + 1, F.lit(0))
    )
    return (
        shared.join(
            profiles.select("doc_id", "n_shingles", F.inline("bands")),
            ["doc_id", "band"],
        )
        .withColumn("first", F.explode(F.array_distinct(prefix)))
        .select(
            F.xxhash64("band", "first").alias("tile"), "doc_id", "n_shingles", "company"
        )
    )


def _build_block_cells(members: DataFrame, tiles: DataFrame) -> DataFrame:
    """Build one cell per block, replicating the tile's hub to each, as near-duplicates may match only their original."""
    primary_hash, replica_hash, sample_hash = (
        F.xxhash64("tile", "doc_id", F.lit(salt)) for salt in range(3)
    )
    hashes = F.array(
        primary_hash,
        F.when(F.pmod(sample_hash, _VISITOR_RATE) == 0, replica_hash).otherwise(
            primary_hash
        ),
    )
    own_blocks = F.array_distinct(
        F.transform(hashes, lambda member_hash: F.pmod(member_hash, "blocks"))
    )
    target_blocks = F.when(
        F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(own_blocks)
    assignments = lookup(members, tiles, "tile", "inner").withColumn(
        "block", F.explode(target_blocks)
    )
    return assignments.select(
        F.xxhash64("tile", "block").alias("cell"),
        "doc_id",
        F.col("doc_id").alias("label"),
    )


def _with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each member's component as `label`, and flag members of their tile's largest component as `settled`."""
    labelled = lookup(members, labels.toDF("doc_id", "label"), "doc_id")
    labelled = labelled.withColumn("label", F.coalesce("label", "doc_id"))
    largest = (
        labelled.groupBy("tile", "label")
        .count()
        .groupBy("tile")
        .agg(F.max(F.struct("count", "label")))
    )
    return lookup(labelled, largest.toDF("tile", "largest"), "tile").select(
        *labelled.columns, (F.col("label") == F.col("largest.label")).alias("settled")
    )


def _find_links(
    batches: Iterator[pa.RecordBatch],
    width: int,
    threshold: Fraction,
    search: _LinkSearch,
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        sets = ShingleSets(batch["text"], width)
        links = []
        for start, end in pairwise(
            [*np.flatnonzero(changes(batch["cell"].to_numpy())), len(batch)]
        ):
            labels = batch["label"][start:end].to_numpy()
            for member, neighbours, jaccard in search(
                Tile(sets, np.arange(start, end), threshold), labels
            ):
                endpoints = labels[member], labels[neighbours]
                links.append((np.maximum(*endpoints), np.minimum(*endpoints), jaccard))
        if links:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*links))),
                names=["doc_id", "other_id", "jaccard"],
            )


def _find_all_links(tile: Tile, labels: np.ndarray) -> Iterator[_Links]:
    for member in range(len(labels) - 1):
        candidates = member + np.flatnonzero(labels[member:] != labels[member])
        yield member, *tile.matches(member, candidates)


def _find_spanning_links(tile: Tile, labels: np.ndarray) -> Iterator[_Links]:
    """Yield enough links to span each connected component, skipping pairs already known to be connected."""
    unvisited, frontier = np.arange(len(labels)), []
    while len(unvisited):
        if frontier:
            member = frontier.pop()
            reached, jaccard = tile.matches(member, unvisited)
            yield member, reached, jaccard
        else:
            reached = unvisited[:1]
        if len(reached):
            is_connected = np.isin(labels[unvisited], labels[reached])
            frontier += unvisited[is_connected].tolist()
            unvisited = unvisited[~is_connected]


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no cell is split across batches. The input must be sorted by cell."""
    buffer = []
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            rows = batch[block]
            cells = rows["cell"].to_numpy()
            last_cell_start = int(np.searchsorted(cells, cells[-1]))
            if last_cell_start or (
                buffer and buffer[-1]["cell"][-1].as_py() != cells[0]
            ):
                yield pa.concat_batches([*buffer, rows[:last_cell_start]])
                buffer = []
            buffer.append(rows[last_cell_start:])
    if buffer:
        yield pa.concat_batches(buffer)
