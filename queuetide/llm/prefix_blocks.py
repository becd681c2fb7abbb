"""Assign documents to overlapping blocks so that any two with similar shingle sets share a block.

Uses prefix filtering (Chaudhuri et al. 2006; Wang et al. 2012): with shingles in a global order, common ones last, two
similar sets must share several shingles in their *prefixes*. A shingle's blocking key is the smallest id of a document
with that shingle in its prefix. The many shingles shared by near-duplicates therefore map to one block, not hundreds.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    floor,
    inline,
    when,
)
from xxhash import xxh3_128_digest

from queuetide.llm.batches import sizes_to_offsets, to_list_array, with_computed_columns
from queuetide.llm.frequent import split_by_frequency
from queuetide.llm.shingles import shingle_sets
from queuetide.operators.skew import lookup_join
from queuetide.session import materialize

# Minimum document frequency within a batch for a shingle to count as common. Affects performance, not results.
MIN_COMMON_FREQUENCY = 3

# Caps the broadcast at 16 MB. Any excluded shingle accounts for at most about a millionth of all occurrences.
MAX_COMMON_SHINGLES = 1 << 20

# Extend prefixes by one shingle for every this many, so that a shared quotation alone doesn't create a block.
EXTRA_PREFIX_SHINGLES = 12


def build_shingle_profiles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Materialize ``doc_id``, ``n_shingles`` and a ``digest`` of the shingle set for each document.

    ``common`` lists the batch's common shingles first seen in this document, and ``holders`` their document counts.
    """

    def compute_profiles(batch: pa.Array) -> Iterator[list]:
        doc_shingles = list(shingle_sets(batch, shingle_size))
        all_shingles = np.concatenate(doc_shingles)
        all_shingles.sort()
        shifted = all_shingles[MIN_COMMON_FREQUENCY - 1 :]
        common, excess_counts = np.unique(
            shifted[shifted == all_shingles[: len(shifted)]], return_counts=True
        )
        common_index = pd.Index(common)
        unassigned = np.append(np.ones(len(common), bool), False)
        assignments = []
        for shingles in doc_shingles:
            indices = common_index.get_indexer(shingles)
            assignments.append(indices[unassigned[indices]])
            unassigned[assignments[-1]] = False
        assigned = np.concatenate(assignments)
        offsets = sizes_to_offsets([len(row) for row in assignments])
        sizes = [len(shingles) for shingles in doc_shingles]
        digests = [xxh3_128_digest(shingles) for shingles in doc_shingles]
        yield [
            sizes,
            digests,
            to_list_array(common[assigned], offsets),
            to_list_array(excess_counts[assigned] + MIN_COMMON_FREQUENCY - 1, offsets),
        ]

    schema = "n_shingles long, digest binary, common array<long>, holders array<long>"
    return materialize(
        with_computed_columns(texts, col("text"), schema, compute_profiles).drop(
            "text"
        ),
        "shingle-profiles",
    )


def block_members(
    texts: DataFrame, profiles: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``block``, ``doc_id`` and ``n_shingles``, deduplicated by shingle set within each block."""
    shingle_window = Window.partitionBy("shingle")
    min_doc_id = when(
        count("*").over(shingle_window) > 1, F.min("doc_id").over(shingle_window)
    )
    shared_counts = (
        _explode_prefix_shingles(texts, profiles, shingle_size, threshold)
        .withColumn("block", coalesce("block", min_doc_id))
        .where(col("block").isNotNull())
        .groupBy("doc_id", "block")
        .count()
        .transform(materialize, "shared-prefixes")
    )
    # Order the blocks globally. Similar sets share at least `min_shared` prefix shingles and are compared in the first
    # block those map to, so a document can be pruned from a block if it has fewer in that and all later blocks combined.
    # Blocks created by an incidental shared shingle rank last and are pruned first.
    block_strengths = shared_counts.groupBy("block").agg(avg("count").alias("strength"))
    numerator, denominator = threshold.as_integer_ratio()
    min_shared = 1 + floor(
        col("n_shingles") * numerator**2 / (denominator**2 * EXTRA_PREFIX_SHINGLES)
    )
    remaining_count = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy("strength", "block")
    )
    return (
        lookup_join(shared_counts, block_strengths, ["block"], "inner")
        .withColumn("from_here_on", remaining_count)
        .join(profiles.select("doc_id", "n_shingles", "digest"), "doc_id")
        .where(col("from_here_on") >= min_shared)
        .groupBy("block", "digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest")
    )


def _explode_prefix_shingles(
    texts: DataFrame, profiles: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per prefix shingle. Common shingles get a precomputed ``block`` and are salted to avoid skew."""
    batch_counts = profiles.select("doc_id", inline(arrays_zip("common", "holders")))
    totals = batch_counts.groupBy("common").agg(
        F.sum("holders").alias("holders"), F.min("doc_id").alias("block")
    )
    top_shingles, _ = split_by_frequency(
        materialize(totals, "common-shingles"), "holders", MAX_COMMON_SHINGLES
    )
    top_shingles = top_shingles.sort_by(
        [("holders", "ascending"), ("common", "ascending")]
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(top_shingles["common"].to_numpy()), top_shingles["block"].to_numpy())
    )

    def generate_prefix_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_index, blocks = broadcast_lookup.value
        for batch in batches:
            rare, ranks = [], []
            for shingles in shingle_sets(batch["text"], shingle_size):
                min_overlap = math.ceil(threshold * len(shingles))
                prefix_length = (
                    len(shingles)
                    - min_overlap
                    + 1
                    + min_overlap // EXTRA_PREFIX_SHINGLES
                )
                indices = common_index.get_indexer(shingles)
                rare.append(shingles[np.flatnonzero(indices < 0)[:prefix_length]])
                ranks.append(
                    np.sort(indices[indices >= 0])[
                        : prefix_length - len(rare[-1])
                    ].copy()
                )
            rare_doc_ids, common_doc_ids = (
                np.repeat(batch["doc_id"].to_numpy(), list(map(len, arrays)))
                for arrays in (rare, ranks)
            )
            null_blocks = pa.nulls(len(rare_doc_ids), pa.int64())
            indices = np.concatenate(ranks)
            yield pa.record_batch(
                {
                    "doc_id": rare_doc_ids,
                    "shingle": np.concatenate(rare),
                    "block": null_blocks,
                }
            )
            salted = common_index.to_numpy()[indices] ^ common_doc_ids
            yield pa.record_batch(
                {"doc_id": common_doc_ids, "shingle": salted, "block": blocks[indices]}
            )

    return texts.mapInArrow(
        generate_prefix_rows, "doc_id long, shingle long, block long"
    )
