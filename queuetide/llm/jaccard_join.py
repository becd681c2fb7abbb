"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Spark groups the documents into blocks so that every similar pair shares a block, then splits large blocks into tiles
of bounded size. Each task builds signature trees for one tile or a pair of tiles, traverses them together to generate
candidate pairs, and verifies the candidates against their full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from queuetide.llm.batches import text_or_empty
from queuetide.llm.components import connected_components
from queuetide.llm.prefix_blocks import block_members, build_shingle_profiles
from queuetide.llm.shingles import intersection_size, shingle_sets
from queuetide.llm.signature_tree import candidate_pairs
from queuetide.operators.skew import lookup_join, prefilter_by_keys
from queuetide.session import materialize

LINKS_SCHEMA = pa.schema(
    {"left_id": pa.int64(), "right_id": pa.int64(), "jaccard": pa.float64()}
)

# A document uses one tile slot, plus one per this many shingles. This bounds both the pair count and memory use.
SHINGLES_PER_SLOT = 4096


class JaccardJoin:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are not truncated, A to Z are lower-cased, and the threshold comparison is exact and inclusive. Shingles are
    compared by 64-bit hash. Null texts and texts without words are never linked. Rows with a null id are excluded,
    rows that share an id are treated as one document that can match on any of its texts, and other columns are
    ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_size: int = 512,
        doc_id: str = "doc_id",
        text: str = "text",
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1000)
        self._tile_size = tile_size
        texts = documents.select(
            col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
        )
        texts = texts.where(col("doc_id").isNotNull())
        self._profiles = build_shingle_profiles(texts, width)

        members = block_members(texts, self._profiles, width, self._threshold)
        slots = 1 + floor(col("n_shingles") / SHINGLES_PER_SLOT)
        members = materialize(
            members.select("block", "doc_id", slots.alias("places")), "block-members"
        )
        blocks = members.groupBy("block").agg(
            self._tiles(lit(True)).alias("tiles"),
            F.min("doc_id").alias("hub"),
            count("*").alias("size"),
        )
        self._members = materialize(
            lookup_join(members, blocks.where(col("size") > 1), ["block"], "inner"),
            "blocks",
        )
        self._texts = materialize(
            prefilter_by_keys(texts, self._members.select("doc_id")), "block-texts"
        )

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` with the same shingle set as a smaller id to the smallest one, its ``representative``."""
        digests = self._profiles.where(col("n_shingles") > 0).select("doc_id", "digest")
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), count("*").alias("size")
        )
        joined = lookup_join(
            digests, groups.where(col("size") > 1), ["digest"], "inner"
        )
        return joined.where(col("doc_id") > col("representative")).select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all links between representatives as ``left_id``, a larger ``right_id``, and ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster; :meth:`components` avoids this.
        """
        members = self._members.select(
            "block", "doc_id", "places", col("doc_id").alias("label")
        )
        return self._links(
            self._tile_pairs(members.withColumn("settled", lit(False))), spanning=False
        ).distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        Pairs already known to be connected are skipped, so the cost is linear in the size of a near-duplicate cluster.
        The first pass joins each tile with itself and with its block's first document. The second pass joins across
        tiles, skipping pairs within the block's largest component.
        """
        all_tiles = sequence(lit(0), col("tiles") - 1)
        tile_ids = when(col("doc_id") == col("hub"), all_tiles).otherwise(
            array(_assign_tile("tiles"))
        )
        tiled = self._members.select(
            "block",
            "doc_id",
            col("doc_id").alias("label"),
            explode(tile_ids).alias("tile"),
        )
        intra_links = self._links(tiled.withColumn("other", col("tile")), spanning=True)
        components = connected_components(
            intra_links.drop("jaccard").union(self.copies())
        )

        multi_tile = _with_component_label(
            self._members.where(col("tiles") > 1).select("block", "doc_id", "places"),
            components,
        )
        component_sizes = multi_tile.groupBy("block", "label").count()
        largest = component_sizes.groupBy("block").agg(
            F.max(struct("count", "label"))["label"].alias("largest")
        )
        flagged = lookup_join(multi_tile, largest, ["block"], "inner").withColumn(
            "settled", col("label") == col("largest")
        )
        cross_links = materialize(
            self._links(
                self._tile_pairs(materialize(flagged, "divided")), spanning=True
            ),
            "links",
        )
        if not cross_links.isEmpty():
            components = connected_components(
                components.union(cross_links.drop("jaccard"))
            )
        labelled = _with_component_label(
            self._profiles.select("doc_id", "n_shingles"), components
        )
        return labelled.withColumnRenamed("label", "component_id")

    def _tiles(self, condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("places")).otherwise(0)) / self._tile_size
        )

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``tile`` and emit one row per ``other`` tile, skipping pairs of ``settled`` tiles."""
        is_settled = col("settled")
        n_open = col("n_open")
        tile_counts = members.groupBy("block").agg(
            self._tiles(~is_settled).alias("n_open"),
            self._tiles(is_settled).alias("n_settled"),
        )
        tile = when(is_settled, n_open + _assign_tile("n_settled")).otherwise(
            _assign_tile("n_open")
        )
        other_tiles = sequence(
            lit(0), when(is_settled, n_open).otherwise(n_open + col("n_settled")) - 1
        )
        joined = lookup_join(members, tile_counts.where(n_open > 0), ["block"], "inner")
        return joined.select(
            "block",
            "doc_id",
            "label",
            tile.alias("tile"),
            explode(other_tiles).alias("other"),
        )

    def _links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        width, threshold = self._width, self._threshold

        def join_cell(cell: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                list(_find_cell_links(cell, width, threshold, spanning)), LINKS_SCHEMA
            )

        cell_keys = {"low": least("tile", "other"), "high": greatest("tile", "other")}
        cells = (
            assignments.join(self._texts, "doc_id")
            .withColumns(cell_keys)
            .groupBy("block", *cell_keys)
        )
        return cells.applyInArrow(join_cell, from_arrow_schema(LINKS_SCHEMA))


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(tile_count_col))


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "doc_id"))


def _find_cell_links(
    cell: pa.Table, width: int, threshold: Fraction, spanning: bool
) -> Iterator[dict]:
    """Yield the links within one tile or between two. With ``spanning``, yield only links that merge components."""
    sets = list(shingle_sets(cell["text"].combine_chunks(), width))
    ids, labels = cell["doc_id"].to_pylist(), cell["label"].to_pylist()
    sides = np.sign(cell["tile"].to_numpy() - cell["other"].to_numpy())
    left_rows = [row for row, side in enumerate(sides) if side <= 0 and len(sets[row])]
    right_rows = [row for row, side in enumerate(sides) if side >= 0 and len(sets[row])]
    right_sets = [sets[row] for row in right_rows] if sides.any() else None
    candidates = candidate_pairs(
        [sets[row] for row in left_rows], right_sets, threshold
    )
    for left, right in zip(
        np.take(left_rows, candidates[0]).tolist(),
        np.take(right_rows, candidates[1]).tolist(),
    ):
        if labels[left] == labels[right]:
            continue
        overlap = intersection_size(sets[left], sets[right])
        similarity = Fraction(overlap, len(sets[left]) + len(sets[right]) - overlap)
        if similarity >= threshold:
            yield dict(
                zip(
                    LINKS_SCHEMA.names,
                    [*sorted((ids[left], ids[right])), float(similarity)],
                )
            )
            if spanning:
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
