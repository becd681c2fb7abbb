"""Resolve chains of forwarded messages to their root messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from queuetide.functions import attributes
from queuetide.operators.skew import lookup_join
from queuetide.session import materialize

JUMPS_PER_PASS = 3


def resolve_forward_roots(deliveries: DataFrame) -> DataFrame:
    """Return each message's root id, hop count, and whether the root appears in ``deliveries``.

    An original message is its own root. All three are null for a message in a cycle or leading into one.
    """
    parent_id = attributes.forwarded_from(col("message_attributes"))
    edges = (
        deliveries.filter(parent_id.isNotNull())
        .groupBy("message_id")
        .agg(F.min(parent_id).alias("ancestor"))
    )
    message_ids = deliveries.select("message_id").distinct()
    seen_ids = message_ids.select(
        col("message_id").alias("ancestor"), lit(True).alias("seen")
    )
    chains = lookup_join(_propagate_roots(edges), seen_ids, ["ancestor"])
    is_original = col("ancestor").isNull()
    at_root = col("at_root")
    return lookup_join(message_ids, chains, ["message_id"]).select(
        "message_id",
        when(is_original, col("message_id"))
        .when(at_root, col("ancestor"))
        .alias("root_id"),
        when(is_original, 0).when(at_root, col("hops").cast("int")).alias("hops"),
        when(is_original, True)
        .when(at_root, col("seen").isNotNull())
        .alias("root_seen"),
    )


def _propagate_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``ancestor`` to its root by pointer jumping, in O(log depth) passes.

    If any unresolved message has a root, the one closest to it resolves in the next pass. Once a pass makes no
    progress, the remaining messages must therefore be in a cycle or lead into one. Each pass is materialized to the
    shared checkpoint directory.
    """
    chains = edges.withColumns({"hops": lit(1).cast("bigint"), "at_root": lit(False)})
    n_unresolved = None
    while True:
        chains = materialize(chains, "forward-chains")
        prev_n_unresolved = n_unresolved
        n_unresolved = chains.filter(~col("at_root")).count()
        if n_unresolved in (0, prev_n_unresolved):
            return chains
        ancestor_lookup = chains.select(
            col("message_id").alias("ancestor"),
            struct("ancestor", "hops", "at_root").alias("onward"),
        )
        for _ in range(JUMPS_PER_PASS):
            chains = lookup_join(chains, ancestor_lookup, ["ancestor"]).select(
                "message_id",
                coalesce("onward.ancestor", "ancestor").alias("ancestor"),
                (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
                coalesce("onward.at_root", lit(True)).alias("at_root"),
            )
