"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

Texts are split into words on ASCII whitespace, with A to Z lower-cased. Each document is represented
by its set of distinct shingles, or by its whole word sequence if that is shorter than one shingle.
Shingles are compared by 64-bit hash. A *link* is a pair that meets the similarity threshold.
Candidates are pruned in stages, none of which introduces false negatives:

1. Identical texts are deduplicated into one *node*, and texts with too many shingles that occur in
   no other text are dropped.
2. Prefix filtering sorts each remaining set by ascending shingle frequency. Linked sets must share
   a prefix shingle (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
   Each prefix shingle's posting list is assigned to the *cell* (candidate block) of its most
   representative node, the one with the lowest rarity.
3. Cells are partitioned into *tiles* of bounded size, in which DivideSkip finds the sets that meet
   the required overlap. Texts from one template create large cells but rarely link, so a bitmap
   filter first prunes sets that differ too much.

Per-cell and per-group aggregates are materialized before being joined back to their members. This
lets adaptive query execution split skewed partitions, which it cannot do next to an aggregation.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ratecraft.llm.batches import distinct, map_texts, window_hashes, word_hashes
from ratecraft.llm.columns import digest
from ratecraft.llm.divide_skip import InvertedLists, ParityBitmaps
from ratecraft.llm.joins import join_lookup, join_skewed
from ratecraft.operators.clusters import find_connected_components
from ratecraft.runtime import materialize

# A tile pairs two slices. A set's weight is its shared shingle count plus a fixed overhead.
SLICE_WEIGHT = 150_000
SET_WEIGHT = 100
HASHES_TYPE = pa.list_(pa.int64())
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class JaccardJoin:
    """An index for finding documents with a Jaccard similarity of at least `percent`.

    Every row is a document, even if its `doc_id` is null or duplicated; other columns are ignored.
    A text that is null or has no words has an empty set and matches nothing. The threshold is
    inclusive. Texts are never truncated, and empty input produces empty output.
    """

    percent: int
    documents: DataFrame  # doc_id, text_id, n_shingles
    texts: DataFrame  # text_id, size, first_id, n_copies
    sets: DataFrame  # node, text_id, first_id, size, rarity, shared
    members: DataFrame  # cell, node, weight, is_home

    @classmethod
    def index(cls, docs: DataFrame, percent: int = 75, width: int = 5) -> "JaccardJoin":
        """Index the `text` of `docs` by shingles of `width` words."""
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "The percentage must lie in 1..100, and the width be at least 1."
            )
        text = col("text").cast("string")
        docs = docs.select("doc_id", text.alias("text"), digest(text).alias("text_id"))
        with _enable_shuffle_cleanup(docs.sparkSession):
            n_shingles = _map_shingle_sets(len, width, pa.int64()).alias("n_shingles")
            documents = materialize(docs.select("doc_id", "text_id", n_shingles))
            texts = materialize(
                documents.filter("n_shingles > 0")
                .groupBy("text_id", col("n_shingles").alias("size"))
                .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_copies"))
            )
            sets = _build_ranked_sets(
                docs, _find_candidates(docs, texts, percent, width), percent, width
            )
            return cls(percent, documents, texts, sets, _assign_cells(sets, percent))

    def components(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, the smallest connected id."""
        return join_lookup(
            self.documents, self._grouped_texts(), "text_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("leader.first_id", "doc_id").alias("component_id"),
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the indexed `docs` to the smallest id per component, keeping all columns."""
        text_id = digest(col("text").cast("string")).alias("text_id")
        rows = docs.select(struct("*").alias("row"), "doc_id", text_id)
        rows = join_lookup(rows, self._grouped_texts(), "text_id", "left")
        leaders = rows.filter("text_id = leader.text_id AND doc_id <=> leader.first_id")
        singletons = rows.filter("leader IS NULL")
        return singletons.unionByName(leaders.dropDuplicates(["text_id"])).select(
            "row.*"
        )

    def membership(self) -> DataFrame:
        """Map each `doc_id` to its `class_id`, the smallest id with the same non-blank text."""
        classes = join_lookup(
            self.documents, self.texts.filter("n_copies > 1"), "text_id", "left"
        )
        return classes.select(
            "doc_id", coalesce("first_id", "doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return each link between distinct texts once, as class ids with `left_id <= right_id`.

        Unlike `components`, the output grows quadratically with the size of a near-duplicate group.
        """
        ids = self.sets.select("node", "first_id")
        links = self._search(
            self.members.withColumn("group", col("node")), every_link=True
        )
        links_with_ids = links.distinct().join(ids.toDF("group", "one"), "group")
        return links_with_ids.join(ids.toDF("joins", "other"), "joins").selectExpr(
            "if(one <= other, one, other) AS left_id",
            "if(one <= other, other, one) AS right_id",
        )

    def _grouped_texts(self) -> DataFrame:
        """Map each `text_id` that has an exact or near duplicate to its component's `leader`."""
        with _enable_shuffle_cleanup(self.sets.sparkSession):
            sort_key = struct(
                isnull("first_id").alias("unnamed"), "first_id", "text_id"
            )
            linked = self._linked_nodes().join(
                self.sets.select("node", sort_key.alias("own")), "node"
            )
            linked = materialize(linked)
        leaders = materialize(
            linked.groupBy("component").agg(F.min("own").alias("leader"))
        )
        near_duplicates = linked.join(leaders, "component").select(
            "own.text_id", "leader"
        )
        exact_duplicates = self.texts.filter("n_copies > 1").select(
            "text_id", sort_key.alias("leader")
        )
        return (
            near_duplicates.unionByName(exact_duplicates)
            .groupBy("text_id")
            .agg(F.min("leader").alias("leader"))
        )

    def _linked_nodes(self) -> DataFrame:
        """Return the connected `component` id of every `node` that belongs to a cell.

        The first pass searches only each node's home cell, which connects most of a large group to
        its representative text. The full search then skips pairs that are already connected, so
        the cost is linear rather than quadratic in the group size.
        """
        home_links = self._search_tiles(self._home_tiles(), every_link=False)
        groups = materialize(
            self.members.filter("is_home")
            .join(home_links.withColumnRenamed("group", "node"), "node", "left")
            .select("node", coalesce("joins", "node").alias("group"))
        )
        cross_group_links = self._search(
            self.members.join(groups, "node"), every_link=False
        )
        roots = groups.select(col("group").alias("entity")).distinct()
        merged_roots = groups.join(roots.toDF("node"), "node", "left_semi").filter(
            "node != group"
        )
        edges = cross_group_links.union(merged_roots).selectExpr(
            "greatest(group, joins) AS entity", "least(group, joins) AS neighbor"
        )
        clusters = materialize(find_connected_components(roots, edges.distinct()))
        components = clusters.selectExpr("entity AS group", "cluster_id AS component")
        return groups.join(components, "group").select("node", "component")

    def _home_tiles(self) -> DataFrame:
        """Partition home cells into slices, replicating each cell's representative to all of them."""
        home_members = self.members.filter("is_home AND node != cell")
        cells = materialize(
            home_members.groupBy("cell").agg(
                _slice_count(_total_weight()).alias("slices")
            )
        )
        assignments = home_members.join(cells, "cell").select(
            "cell", "node", _own("slices").alias("tile")
        )
        representatives = cells.select(
            "cell", col("cell").alias("node"), explode(_slice_indices("slices"))
        )
        role_flags = dict.fromkeys(["is_stray", "asks", "listed"], lit(True))
        return assignments.union(representatives).withColumns(
            {"group": col("node"), **role_flags}
        )

    def _search(self, members: DataFrame, every_link: bool) -> DataFrame:
        """Find links between members of the same cell whose `group` differs.

        Members outside the cell's largest group (`is_stray`) form the probe side. Each probe slice
        (`asks`) is searched against each indexed slice (`listed`) of the whole cell.
        """
        members = materialize(members)
        cells = materialize(
            members.groupBy("cell", "group")
            .agg(_total_weight().alias("weight"))
            .groupBy("cell")
            .agg(
                max_by("group", "weight").alias("largest"),
                _slice_count(F.sum("weight") - F.max("weight")).alias("rows"),
                _slice_count(F.sum("weight")).alias("columns"),
            )
            .filter("rows > 0")
        )
        outside_largest = col("group") != col("largest")
        n_columns = col("columns")
        index_tiles = transform(
            _slice_indices("rows"), lambda row: row * n_columns + _own("columns")
        )
        probe_tiles = transform(
            _slice_indices("columns"), lambda column: _own("rows") * n_columns + column
        )
        tiles = when(outside_largest, array_union(index_tiles, probe_tiles)).otherwise(
            index_tiles
        )
        role_flags = {
            "is_stray": outside_largest,
            "asks": outside_largest & (floor(col("tile") / n_columns) == _own("rows")),
            "listed": col("tile") % n_columns == _own("columns"),
        }
        assignments = members.join(cells, "cell").withColumn("tile", explode(tiles))
        links = self._search_tiles(assignments.withColumns(role_flags), every_link)
        return links.selectExpr(
            "greatest(group, joins) AS group", "least(group, joins) AS joins"
        )

    def _search_tiles(self, assignments: DataFrame, every_link: bool) -> DataFrame:
        percent = self.percent

        def search_tile(tile: pa.Table) -> pa.Table:
            links = np.array(
                _find_links_in_tile(tile, percent, every_link), np.int64
            ).reshape(-1, 2)
            return pa.table({"group": links[:, 0], "joins": links[:, 1]})

        assignments = assignments.select(
            "cell", "tile", "node", "group", "is_stray", "asks", "listed"
        )
        tile_sets = assignments.join(
            self.sets.select("node", "size", "rarity", "shared"), "node"
        )
        return tile_sets.groupBy("cell", "tile").applyInArrow(
            search_tile, "group bigint, joins bigint"
        )


def _find_links_in_tile(
    tile: pa.Table, percent: int, every_link: bool
) -> list[tuple[int, int]]:
    """Match each probe set against the indexed sets that precede it, most representative first.

    Returns all linked pairs of groups if `every_link` is set. Otherwise, pairs each group with the
    first group in its connected component.
    """
    tile = tile.sort_by(
        [(name, "ascending") for name in ("is_stray", "rarity", "node")]
    )
    sizes, groups, is_probe, is_indexed = (
        tile[name].to_numpy() for name in ("size", "group", "asks", "listed")
    )
    shared_shingles = tile["shared"].combine_chunks()
    offsets = shared_shingles.offsets.to_numpy()
    inverted_index = InvertedLists(
        shared_shingles.values.to_numpy(), offsets, is_indexed
    )
    bitmaps = ParityBitmaps(shared_shingles.values.to_numpy(), offsets)
    max_overlap = np.diff(offsets) * is_indexed
    _, first_indices, inverse_indices = np.unique(
        groups, return_index=True, return_inverse=True
    )
    roots, links = first_indices[inverse_indices], []
    for probe in np.flatnonzero(is_probe):
        required_overlap = -(
            -percent * (sizes[probe] + sizes[:probe]) // (100 + percent)
        )
        candidates = np.flatnonzero(
            (required_overlap <= max_overlap[:probe]) & (roots[:probe] != roots[probe])
        )
        candidates = candidates[
            bitmaps.most_shared(probe, candidates) >= required_overlap[candidates]
        ]
        if every_link:
            links += [
                (probe, match)
                for match in inverted_index.search(probe, candidates, required_overlap)
            ]
            continue
        while (
            match := next(
                inverted_index.search(probe, candidates, required_overlap), None
            )
        ) is not None:
            new_root, old_root = sorted(roots[[probe, match]])
            roots[roots == old_root] = new_root
            candidates = candidates[
                (candidates > match) & (roots[candidates] != new_root)
            ]
    links += [(index, roots[index]) for index in first_indices if roots[index] != index]
    return [(groups[left], groups[right]) for left, right in links]


def _find_candidates(
    docs: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return the `texts` that could share at least `percent` of their shingles with other texts.

    Shingles unique to one text are counted over only part of the hash range. This undercounts them,
    which cannot cause false negatives, and still prunes texts that are mostly unique.
    """
    per_mille = 15 * (100 - percent)
    sampled_shingles = _map_shingle_sets(
        lambda hashes: hashes[(hashes >> 20) % 1000 <= per_mille], width, HASHES_TYPE
    )
    text_hash = xxhash64("text_id").alias("owner")
    unique_counts = (
        docs.select(text_hash, sampled_shingles.alias("counted"))
        .select("owner", explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    texts_with_counts = texts.select("*", text_hash).join(
        unique_counts, "owner", "left"
    )
    return texts_with_counts.filter(100 * max_overlap >= percent * col("size")).select(
        texts.columns
    )


def _build_ranked_sets(
    docs: DataFrame, candidates: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return each viable candidate with its shingles `shared` with other candidates, rarest first.

    `rarity` is the mean inverse frequency of a candidate's shingles. It is lowest for the text that
    the others were copied from.
    """
    nodes = materialize(
        join_lookup(docs, candidates, "text_id")
        .filter("doc_id <=> first_id")
        .dropDuplicates(["text_id"])
        .select(
            "text_id",
            "first_id",
            "size",
            _map_shingle_sets(np.asarray, width, HASHES_TYPE).alias("set"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    postings = nodes.select("node", explode("set").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    ranked_sets = (
        join_skewed(postings, frequencies, "shingle", "node")
        .repartition("node")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            count("*").alias("n_shared"),
            F.sum(1 - 1 / col("count")).alias("commonness"),
        )
    )
    rarity = 1 - col("commonness") / col("size")
    return materialize(
        ranked_sets.join(nodes.drop("set"), "node")
        .filter(100 * col("n_shared") >= percent * col("size"))
        .select("node", "text_id", "first_id", "size", rarity.alias("rarity"), "shared")
    )


def _assign_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each node to the cell of every prefix shingle that could be its first match in a link.

    A node's home cell is the one whose representative has the lowest rarity.
    """
    size = col("size")
    n_shared = F.size("shared").cast("bigint")
    prefix = F.slice(
        "shared", 1, (n_shared - ceil(percent * size / 100) + 1).cast("int")
    )
    postings = sets.select(
        "node", "size", "rarity", n_shared.alias("n_shared"), prefix.alias("leading")
    ).select(
        "node",
        "size",
        "rarity",
        "n_shared",
        posexplode("leading").alias("at", "shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("count"),
        F.min("size").alias("smallest"),
        F.min("rarity").alias("cell_rarity"),
        min_by("node", struct("rarity", "node")).alias("cell"),
    )
    n_remaining = col("n_shared") - col("at")
    can_meet_threshold = (100 + percent) * n_remaining >= percent * (
        size + col("smallest")
    )
    cells = sort_array(collect_set(struct("cell_rarity", "cell")))["cell"]
    return materialize(
        join_skewed(postings, shingle_stats.filter("count > 1"), "shingle", "node")
        .filter(can_meet_threshold | (col("node") == col("cell")))
        .groupBy("node", (col("n_shared") + SET_WEIGHT).alias("weight"))
        .agg(cells.alias("cells"))
        .select("node", "weight", posexplode("cells").alias("rank", "cell"))
        .selectExpr("cell", "node", "weight", "rank = 0 AS is_home")
    )


def _map_shingle_sets(
    func: Callable[[np.ndarray], object], width: int, return_type: pa.DataType
) -> Column:
    """Apply `func` to the distinct shingle hashes of each row's `text`."""

    def process_batch(texts: list[bytes]) -> Iterator:
        for words in word_hashes([text.lower() for text in texts]):
            yield func(
                distinct(window_hashes(words, min(width, len(words))).view(np.int64))
            )

    return map_texts(col("text"), process_batch, return_type)


def _total_weight() -> Column:
    """Sum the set weights, capping each at one slice because a set cannot be split."""
    return F.sum(least("weight", lit(SLICE_WEIGHT)))


def _slice_count(weight: Column) -> Column:
    return ceil(weight / SLICE_WEIGHT)


def _own(slice_count_col: str) -> Column:
    return pmod(xxhash64("node", lit(slice_count_col)), col(slice_count_col))


def _slice_indices(slice_count_col: str) -> Column:
    return sequence(lit(0), col(slice_count_col) - 1)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files once a result is materialized, as they are never reread."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
