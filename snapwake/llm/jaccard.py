"""Exact Jaccard similarity join on word shingles, using the size-aware heavy-light method.

1. Convert texts to shingle sets and group identical sets into equivalence classes (`shingles`).
2. Prune the sets that provably have no match, usually most, using a subset of their shingles.
3. Generate join keys: subsets for small sets, single shingles for large ones (`heavy_light`).
4. Compare sets that share a key exactly, in tiles of bounded size (`tiles`).

Two documents match if their intersection is at least `percent` of their union. Null, empty and
blank texts never match, not even each other. Each row counts as a document, even if its `doc_id`
is duplicated or null, but null ids sort last when choosing the smallest id.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from snapwake.llm import heavy_light, tiles
from snapwake.llm.components import find_connected_components
from snapwake.llm.frames import (
    join_lookup,
    get_shuffle_partitions,
    make_unique_column_name,
    stored,
)
from snapwake.llm.shingles import SET_KEY, ShingleExchange, summarize_shingle_set
from snapwake.llm.tiles import Tile
from snapwake.operators.sieve import sieve
from snapwake.operators.skew import lookup
from snapwake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of texts to select by Bloom filter (at most three scans). Above this, a join is
# cheaper.
MOST_SIEVED = 200_000_000


@dataclass(frozen=True)
class JoinSettings:
    """Join settings: a Jaccard threshold of `percent` over shingles of `width` words.

    The other fields only affect performance. `boundary` overrides the light-set size limit.
    `first_room` is the approximate number of sets per tile in the fast first pass, and `room` the
    approximate number per tile side in the exhaustive pass.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None
    first_room: int = 32
    room: int = 512

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


class JaccardJoin:
    """Similarity self-join on a table of `doc_id` and `text`. The constructor indexes the texts."""

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._settings = settings
        width, percent = settings.width, settings.percent
        summaries = docs.select(
            _build_document_key().alias("doc"),
            summarize_shingle_set("text", width).alias("set"),
        )
        members = materialize(
            summaries.select("doc", "set.*"), "sets", total=F.sum("n_shingles")
        )
        self._members = members.rows.drop("frequent")
        total_shingles = members.measures["total"] or 0
        exchange = ShingleExchange(
            members.rows, width, members.row_count, total_shingles
        )
        candidates = heavy_light.filter_candidate_sets(
            self._shared_shingles(docs, exchange), percent
        )
        self._sets = stored(
            candidates.withColumn("node", monotonically_increasing_id()), "sets"
        )
        self.boundary = settings.boundary
        if self.boundary is None:
            self.boundary = heavy_light.find_optimal_boundary(self._sets, percent)
        log.info("sets of up to %d shingles are joined by their subsets", self.boundary)
        self._places = stored(
            tiles.assign_blocks(self._with_keys(self._sets), percent), "places"
        )

    def components(self) -> DataFrame:
        """Return one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in
        its connected component) and `class_id` (the smallest id with an identical shingle set).
        """
        return self._placed_members().select(
            "doc.doc_id",
            "n_shingles",
            col("first_of_component.doc_id").alias("component_id"),
            col("first_of_class.doc_id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: `left_id` and `right_id` (their class ids,
        smaller first), `intersection` and `similarity`.

        Near-duplicates produce quadratically many pairs; `components` does not need them all.
        """
        block_assignments = self._places.withColumn("group", col("node"))
        matches = self._compare(
            tiles.complete_tiles(block_assignments, self._settings.room),
            Tile.links,
            "source long, target long, overlap long",
        )
        endpoints = [
            least("source", "target").alias("a"),
            greatest("source", "target").alias("b"),
        ]
        pairs = matches.select(*endpoints, "overlap").distinct()
        classes = self._classes().join(self._sets.select(*SET_KEY, "node"), SET_KEY)
        class_lookup = stored(
            classes.select("node", "first_of_class.doc_id", "n_shingles"), "classes"
        )
        for side in ("a", "b"):
            pairs = pairs.join(
                class_lookup.toDF(side, f"{side}_id", f"{side}_size"), side
            )
        overlap = col("overlap")
        ids = array_sort(array("a_id", "b_id"))
        return pairs.select(
            ids[0].alias("left_id"),
            ids[1].alias("right_id"),
            overlap.alias("intersection"),
            (overlap / (col("a_size") + col("b_size") - overlap)).alias("similarity"),
        )

    def surplus(self) -> DataFrame:
        """Return the documents that have rows to drop. `key` is the document key, and `value` is
        true if one of its rows should be kept."""
        by_document = self._placed_members().groupBy(
            col("doc").alias("key"),
            (col("doc") == col("first_of_component")).alias("value"),
        )
        return (
            by_document.count().filter(~col("value") | (col("count") > 1)).drop("count")
        )

    def _shared_shingles(self, docs: DataFrame, exchange: ShingleExchange) -> DataFrame:
        """Find the shingles shared between candidate sets, using one text per set."""
        candidates = exchange.promising_sets(docs, self._settings.percent)
        representatives = (
            self._classes()
            .join(candidates, SET_KEY)
            .withColumnRenamed("first_of_class", "doc")
        )
        candidate_docs = materialize(
            representatives.drop("digest"), "promising", total=F.sum("n_shingles")
        )
        texts = docs.select(_build_document_key().alias("doc"), "text")
        if candidate_docs.row_count <= MOST_SIEVED:
            texts = sieve(texts, candidate_docs, "doc")
        else:
            texts = lookup(texts, candidate_docs.rows, ["doc"], "left_semi")
        return exchange.shared_shingles(texts, candidate_docs.measures["total"] or 0)

    def _with_keys(self, sets: DataFrame) -> DataFrame:
        return heavy_light.with_join_keys(sets, self._settings.percent, self.boundary)

    def _compare(
        self,
        tile_assignments: DataFrame,
        compare_fn: Callable[[Tile], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join the sets to their tile assignments and apply `compare_fn` to each tile."""
        percent = self._settings.percent
        tiled_sets = tile_assignments.join(
            self._sets.select("node", "n_shingles", "n_shared", "shingles"), "node"
        )
        # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
        repartitioned = tiled_sets.repartition(
            get_shuffle_partitions(tile_assignments.sparkSession), "area", "tile"
        )
        by_tile = self._with_keys(repartitioned).groupBy("area", "tile")
        return by_tile.applyInArrow(
            lambda table: compare_fn(Tile(table, percent)), schema
        )

    def _groups(self) -> DataFrame:
        """Return the connected components of the sets, as `node` and `group`.

        The first pass resolves normal-sized blocks and connects most of each oversized block. The
        second compares sets that are still disconnected, so no edge between components is missed.
        """
        settings = self._settings
        schema = "source long, target long"
        oversized_blocks = materialize(
            tiles.find_oversized_blocks(self._places, settings.first_room), "areas"
        )
        first_pass_tiles = tiles.assign_overlapping_tiles(
            self._places, oversized_blocks.rows
        )
        components = find_connected_components(
            self._compare(first_pass_tiles, Tile.merges, schema)
        )
        if not oversized_blocks.row_count:
            return components
        oversized_members = _with_group(
            self._places.join(oversized_blocks.rows, "area", "left_semi"), components
        )
        unresolved = tiles.reblock_unresolved(stored(oversized_members, "places"))
        second_pass_tiles = tiles.complete_tiles(unresolved, settings.room)
        new_edges = materialize(
            self._compare(second_pass_tiles, Tile.merges, schema), "edges"
        )
        return (
            find_connected_components(new_edges.rows.union(components))
            if new_edges.row_count
            else components
        )

    def _classes(self) -> DataFrame:
        non_empty = self._members.filter(col("n_shingles") > 0)
        return non_empty.groupBy(*SET_KEY).agg(F.min("doc").alias("first_of_class"))

    def _placed_members(self) -> DataFrame:
        """Return every document with the representatives of its class and its component."""
        candidates = _with_group(self._sets.select(*SET_KEY, "node"), self._groups())
        classes = stored(self._classes().join(candidates, SET_KEY, "left"), "classes")
        ungrouped, grouped = (
            classes.filter(col("group").isNull() == is_null)
            for is_null in (True, False)
        )
        representatives = grouped.groupBy("group").agg(
            F.min("first_of_class").alias("first_of_component")
        )
        class_lookup = grouped.join(stored(representatives, "components"), "group")
        class_lookup = class_lookup.unionByName(ungrouped, allowMissingColumns=True)
        return self._members.join(class_lookup, SET_KEY, "left").withColumns(
            {
                "first_of_class": coalesce("first_of_class", "doc"),
                "first_of_component": coalesce(
                    "first_of_component", "first_of_class", "doc"
                ),
            }
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each connected component, with all its columns.

    Rows with the same id and text are deduplicated to one.
    """
    duplicates = materialize(
        JaccardJoin(docs, settings).surplus(), "surplus", twins=F.max("value")
    )
    keep_col = make_unique_column_name(docs, "_stays")
    flagged_docs = join_lookup(docs, _build_document_key(), duplicates.rows, keep_col)
    unique_docs = flagged_docs.filter(col(keep_col).isNull())
    if duplicates.measures["twins"]:
        exact_duplicates = flagged_docs.filter(col(keep_col)).withColumn(
            keep_col, _build_document_key()
        )
        unique_docs = unique_docs.drop(keep_col).unionByName(
            exact_duplicates.dropDuplicates([keep_col]).drop(keep_col)
        )
    return unique_docs.drop(keep_col)


def _build_document_key() -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to disambiguate duplicate ids."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("text_hash")
    )


def _with_group(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
