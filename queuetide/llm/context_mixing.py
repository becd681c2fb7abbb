"""Language-model scoring by logistic context mixing, in bits per byte.

Training counts every nibble of every text under each predictor's hashed context. Tasks compute partial counts, which
Spark aggregates by table stripe. Scoring mixes the predictions for each bit. Each text starts from the trained mixer,
which then adapts to that text only, so scores are independent of other scored texts and of partitioning.

The tables grow with the corpus. Small tables are broadcast and large ones are joined; both produce identical scores.
"""

import math
import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, pmod, sha2, unhex

from queuetide.llm.batches import (
    to_ragged_bytes,
    chunk_slices,
    temp_column_name,
    text_or_empty,
    with_computed_columns,
)
from queuetide.llm.bit_contexts import (
    group_by_length,
    log_odds,
    slot_offsets,
    iter_steps,
)
from queuetide.llm.mixer import Mixer
from queuetide.llm.stored_odds import (
    STRIPE_CELLS,
    FetchedOdds,
    Odds,
    StoredOdds,
    cell_counts,
    packed,
    unpack_stripe,
    count_keys_by_stripe,
)
from queuetide.operators.skew import lookup_join
from queuetide.session import materialize, settings

TRAINING_RATE, SCORING_RATE = 0.01, 0.005

# Texts are hash-partitioned into partitions of roughly PART_BYTES each.
PART_BYTES, MIN_PARTS = 1 << 23, 4

# Approximate amount of text whose keys are deduplicated together. Larger chunks shuffle fewer duplicate keys.
MAX_CHUNK_BYTES = 1 << 25

# The learning rates are tuned for about this many texts per mixer, so larger corpora train more mixers.
TEXTS_PER_MIXER = 500

# Vocabulary size grows roughly with the square root of corpus size (Heaps' law), so the tables are sized to match.
SLOTS_PER_ROOT_BYTE, MIN_SLOT_BITS = 64, 18

# By default, shuffle files remain until garbage collection. Threads share the session config, hence the lock.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


@dataclass(frozen=True)
class LogOddsTable:
    """The predictors' log-odds, kept as compressed ``stripes`` during broadcast and on idle workers."""

    slot_bits: int
    stripes: dict[int, bytes]

    def unpack(self) -> np.ndarray:
        """Decompress all stripes into one array. Unseen contexts have log-odds of zero."""
        table = _empty_table(self.slot_bits)
        for stripe, odds in self.stripes.items():
            table[stripe] = unpack_stripe(odds)
        return table.reshape(-1)


@dataclass(frozen=True)
class MixingModel:
    """The trained log-odds table and the initial mixer used for each text."""

    table: LogOddsTable | StoredOdds
    mixer: Mixer

    def measure(
        self, texts: pa.Array, rate: float = SCORING_RATE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted byte count and log loss in nats. Use :func:`score` for ``StoredOdds`` tables."""
        return _score_texts(
            texts, self.table.unpack(), self.table.slot_bits, self.mixer, rate
        )


def train(
    documents: DataFrame, max_broadcast_bits: int = 21, text: str = "text"
) -> MixingModel:
    """Build count tables from the full text of all documents and fit the initial mixer weights on distinct texts.

    Table size grows with the corpus and is unbounded. Tasks hold the full tables only if the largest has at most
    ``2 ** max_broadcast_bits`` slots (176 MB in total by default); this does not affect results. Null text is treated
    as empty, duplicate rows are each counted, and empty input gives every bit a probability of 0.5.
    """
    texts = documents.select(text_or_empty(text).alias("text"))
    n_bytes = _count_bytes(texts)
    slot_bits = max(
        MIN_SLOT_BITS, (SLOTS_PER_ROOT_BYTE * math.isqrt(n_bytes)).bit_length()
    )
    use_broadcast = slot_bits <= max_broadcast_bits
    stripes = materialize(
        _build_odds_stripes(texts, slot_bits, use_broadcast), "context-tables"
    )

    def build_table(col_name: str) -> LogOddsTable | StoredOdds:
        odds = stripes.select("stripe", col(col_name).alias("odds"))
        return (
            LogOddsTable(slot_bits, dict(odds.toLocalIterator()))
            if use_broadcast
            else StoredOdds(slot_bits, odds)
        )

    mixer = _fit_mixer(texts, n_bytes, build_table("left_out"))
    return MixingModel(build_table("counted"), mixer)


def score(documents: DataFrame, model: MixingModel, text: str = "text") -> DataFrame:
    """Add ``score`` (the log10 probability of the text, including its end-of-text marker) and ``bits_per_byte``.

    Text is whitespace-normalized and ASCII-lowercased. Null is treated as empty, so only the marker is scored.
    Identical texts get identical scores. Input columns are preserved unless an output column has the same name.
    A shuffle is needed only when the tables are too large to broadcast.
    """
    if isinstance(model.table, StoredOdds):
        return _score_by_join(documents, model.table, model.mixer, text)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Iterator[list]:
        yield _scores(*broadcast_model.value.measure(texts))

    return with_computed_columns(
        documents,
        text_or_empty(text),
        "score double, bits_per_byte double",
        score_batch,
    )


def _score_by_join(
    documents: DataFrame, table: StoredOdds, mixer: Mixer, text: str
) -> DataFrame:
    texts = documents.select(text_or_empty(text).alias("text"))
    digest_col = temp_column_name()
    slot_bits = table.slot_bits

    def score_partition(partition: pa.Array, odds: Odds) -> pa.Table:
        digests = pa.array(
            [sha256(value.as_buffer()).digest() for value in partition], pa.binary()
        )
        scores = _scores(*_score_texts(partition, odds, slot_bits, mixer, SCORING_RATE))
        return pa.table([digests, *scores], [digest_col, "score", "bits_per_byte"])

    schema = f"{digest_col} binary, score double, bits_per_byte double"
    scores_df = _map_text_partitions(
        texts, _count_bytes(texts), table, score_partition, schema
    )
    keyed_df = documents.withColumn(
        digest_col, unhex(sha2(text_or_empty(text), 256))
    ).drop("score", "bits_per_byte")
    return lookup_join(keyed_df, scores_df, [digest_col]).drop(digest_col)


def _score_texts(
    texts: pa.Array, odds: Odds, slot_bits: int, start: Mixer, rate: float
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.zeros(len(texts), np.int64)
    losses = np.zeros(len(texts))
    for indices, streams in group_by_length(texts):
        sizes[indices], mixer = [len(stream) for stream in streams], start.spread(
            len(streams)
        )
        for step in iter_steps(streams, slot_bits):
            losses[indices[: len(step.live)]] += mixer.advance(odds, step, rate)
    return sizes, losses


def _scores(sizes: np.ndarray, losses: np.ndarray) -> list[np.ndarray]:
    return [-losses / math.log(10), losses / math.log(2) / sizes]


def _count_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _empty_table(slot_bits: int) -> np.ndarray:
    """Allocate a zeroed table with one row per stripe. The last row holds second-nibble slots that overflow the end."""
    # Workers are reused, and Arrow's memory pool would otherwise retain memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    return np.zeros(
        (math.ceil(16 * slot_offsets(slot_bits)[-1] / STRIPE_CELLS) + 1, STRIPE_CELLS),
        np.uint32,
    )


def _chunk_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Rebatch texts into chunks of at most ``MAX_CHUNK_BYTES``. An oversized text gets its own chunk."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in chunk_slices(
            to_ragged_bytes(batch["text"])[1], MAX_CHUNK_BYTES // 8
        ):
            texts = batch["text"][row_slice]
            if buffer and buffered_bytes + texts.nbytes > MAX_CHUNK_BYTES:
                yield pa.concat_arrays(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(texts)
            buffered_bytes += texts.nbytes
    if buffer:
        yield pa.concat_arrays(buffer)


def _build_odds_stripes(texts: DataFrame, slot_bits: int, dense: bool) -> DataFrame:
    """Compute log-odds per ``stripe`` from full counts (``counted``) and leave-one-out counts (``left_out``).

    If ``dense``, each task counts into a full table. Otherwise it emits sparse key counts for each chunk of texts.
    """

    def count_dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _empty_table(slot_bits)
        for _, streams in (
            group for batch in batches for group in group_by_length(batch["text"])
        ):
            for step in iter_steps(streams, slot_bits):
                cells = step.cells
                # Route padding past the end of a text to a cell that no context uses.
                cells[:, ~step.live] = counts.size - 1
                np.add.at(counts.reshape(-1), cells.reshape(-1), np.uint32(1))
        for stripe in np.flatnonzero(counts.any(axis=1)):
            yield pa.record_batch(
                {"stripe": [stripe], "counts": [packed(counts[stripe])]}
            )

    def count_sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_keys_by_stripe(chunk, slot_bits) for chunk in _chunk_texts(batches)
        )

    def sum_dense_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        stripes = (
            unpack_stripe(counts.as_buffer())
            for batch in batches
            for counts in batch["counts"]
        )
        return sum(stripes, np.zeros(STRIPE_CELLS, np.int64))

    def aggregate_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = sum_dense_counts(batches) if dense else cell_counts(batches)
        odds = {
            "counted": [packed(log_odds(counts))],
            "left_out": [packed(log_odds(counts, left_out=1))],
        }
        yield pa.record_batch({"stripe": [key[0].as_py()], **odds})

    if dense:
        partial_counts = texts.mapInArrow(count_dense, "stripe long, counts binary")
    else:
        partial_counts = texts.mapInArrow(
            count_sparse, "stripe long, places binary, counts binary"
        )
    return partial_counts.groupBy("stripe").applyInArrow(
        aggregate_stripe, "stripe long, counted binary, left_out binary"
    )


def _distinct_texts(batches: Iterable[pa.RecordBatch]) -> pa.Array:
    return pa.chunked_array([batch["text"] for batch in batches]).unique().sort()


def _map_text_partitions(
    texts: DataFrame,
    n_bytes: int,
    table: LogOddsTable | StoredOdds,
    partition_fn: Callable[[pa.Array, Odds], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition distinct texts, apply ``partition_fn`` to each partition and its log-odds, and materialize."""
    slot_bits = table.slot_bits
    n_partitions = max(MIN_PARTS, math.ceil(n_bytes / PART_BYTES))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Duplicates hash to the same partition, so each batch only needs to shuffle one copy.
        return (pa.record_batch({"text": batch["text"].unique()}) for batch in batches)

    partitioned_df = texts.mapInArrow(deduplicate_batches, "text string").withColumn(
        "part", pmod(F.hash("text"), lit(n_partitions))
    )
    if isinstance(table, LogOddsTable):
        broadcast_table = texts.sparkSession.sparkContext.broadcast(table)

        def apply_with_broadcast_odds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from partition_fn(
                _distinct_texts(batches), broadcast_table.value.unpack()
            ).to_batches()

        results = materialize(
            partitioned_df.groupBy("part").applyInArrow(
                apply_with_broadcast_odds, schema
            ),
            "mixed-parts",
        )
        broadcast_table.destroy()
        return results

    def build_lookup_requests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lookup_keys = count_keys_by_stripe(
            pa.concat_arrays([batch["text"] for batch in batches]), slot_bits
        ).drop_columns("counts")
        yield lookup_keys.append_column("bundle", pa.repeat(key[0], len(lookup_keys)))

    def apply_with_fetched_odds(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        odds = FetchedOdds.of(lookup_results, slot_bits)
        partitions = (
            chunk.filter(pc.equal(chunk["part"], partition_id))
            for partition_id in chunk["part"].unique()
        )
        return pa.concat_tables(
            partition_fn(_distinct_texts(partition.to_batches()), odds)
            for partition in partitions
        )

    # Each task processes one chunk (the "bundle" column), and both uses of chunks_df share the same shuffle.
    n_chunks = min(
        n_partitions,
        max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_bytes / MAX_CHUNK_BYTES),
        ),
    )
    chunks_df = partitioned_df.withColumn(
        "bundle", col("part") % n_chunks
    ).repartitionById(n_chunks, "bundle")
    odds_df = table.fetch(
        chunks_df.groupBy("bundle").applyInArrow(
            build_lookup_requests, "stripe long, places binary, bundle int"
        )
    )
    cogrouped = chunks_df.groupBy("bundle").cogroup(
        odds_df.repartitionById(n_chunks, "bundle").groupBy("bundle")
    )
    with _SHUFFLE_CLEANUP_LOCK, settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(
            cogrouped.applyInArrow(apply_with_fetched_odds, schema), "mixed-parts"
        )


def _fit_mixer(
    texts: DataFrame, n_bytes: int, left_out: LogOddsTable | StoredOdds
) -> Mixer:
    """Train mixers online on disjoint shards of the distinct texts, then average their weights in Spark.

    Uses leave-one-out log-odds; otherwise the mixer would overfit to contexts seen only in the text being predicted.
    """
    slot_bits = left_out.slot_bits
    untrained = Mixer.untrained()

    def fit_shard(shard: pa.Array, odds: Odds) -> pa.Table:
        mixer = Mixer.untrained()
        # Train on the longest texts first: their final blocks have few active lanes, which makes updates noisy.
        for _, streams in reversed(list(group_by_length(shard))):
            for step in iter_steps(streams, slot_bits):
                mixer = mixer.spread(len(step.live))
                mixer.learn(odds, step, TRAINING_RATE)
        mixer = mixer.spread(1)
        params = np.append(mixer.weights, mixer.slopes)
        return pa.table({"place": np.arange(len(params)), "value": params})

    def fit_partition(partition: pa.Array, odds: Odds) -> pa.Table:
        n_mixers = math.ceil(len(partition) / TEXTS_PER_MIXER)
        return pa.concat_tables(
            fit_shard(partition[i::n_mixers], odds) for i in range(n_mixers)
        )

    params_df = _map_text_partitions(
        texts, n_bytes, left_out, fit_partition, "place long, value float"
    )
    # Cast to decimal so the average does not depend on summation order.
    means = sorted(
        params_df.groupBy("place")
        .agg(avg(col("value").cast("decimal(20, 10)")))
        .collect()
    )
    if not means:
        return untrained
    weights, slopes = np.split(
        np.array([mean for _, mean in means], np.float32), [untrained.weights.size]
    )
    return Mixer(
        weights.reshape(untrained.weights.shape), slopes.reshape(untrained.slopes.shape)
    )
