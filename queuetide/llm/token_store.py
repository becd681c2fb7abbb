"""On-disk storage for token ids, sorted by document id and entropy-coded in independently decodable blocks.

A store is a directory of three Parquet tables, so it uses Spark's commit protocol and works on any file system:

``frequencies``  corpus-wide token frequencies, shared by all blocks
``blocks``       one row per block, with its frame (see ``rans``) and the ids and lengths of its complete documents
``shards``       the token offset of each sorted shard; written last, so a partial store cannot be read
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from queuetide.llm.batches import to_binary_array, sizes_to_offsets, to_ragged_bytes
from queuetide.llm.rans import Coder, scale_counts
from queuetide.llm.shards import sort_into_shards, compute_shard_offsets
from queuetide.llm.tokens import TextEncoder, tokenize
from queuetide.session import materialize

FREQUENCIES_SCHEMA = "token long, frequency long"
SHARDS_SCHEMA = "shard int, shard_start long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
BLOCKS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frame": pa.binary(),
    }
)

# Rows are large and already compressed. By default Parquet would buffer 100 of them before checking the page size.
BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

COUNT_BATCH_SIZE = 1 << 20


def write_tokens(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    block_tokens: int = 1 << 20,
    lanes: int = 1024,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize the full text of each document and write a new store at ``path``.

    A block ends with the document that brings it to ``block_tokens``; a very long document produces a block with more
    checkpoints. Null text is treated as empty. Null ids sort first, rows with duplicate ids are all stored adjacently
    in unspecified order, and other columns are ignored. Empty input produces a readable, empty store.
    """
    spark = documents.sparkSession
    id_type = encoder.id_type()
    texts = documents.select(
        col(doc_id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    tokenized = materialize(
        tokenize(texts, encoder).select("doc_id", "ids"), "tokens", compression="zstd"
    )

    frequencies = scale_counts(_collect_frequencies(_count_tokens(tokenized, id_type)))
    table = pa.table(
        {
            "token": np.flatnonzero(frequencies),
            "frequency": frequencies[frequencies > 0],
        }
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")
    coder = spark.sparkContext.broadcast(Coder.of(frequencies))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for rows in _group_into_blocks(batches, block_tokens * id_type.itemsize):
            ids, doc_ids = np.frombuffer(
                b"".join(row["ids"] for row in rows), id_type
            ), [row["doc_id"] for row in rows]
            block = {
                "shard": rows[0]["shard"],
                "offset": offset,
                "n_tokens": len(ids),
                "first_id": next(
                    (doc_id for doc_id in doc_ids if doc_id is not None), None
                ),
                "last_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "lengths": [len(row["ids"]) // id_type.itemsize for row in rows],
                "frame": coder.value.encode(ids, lanes),
            }
            offset += len(ids)
            yield pa.RecordBatch.from_pylist([block], BLOCKS_SCHEMA)

    blocks = sort_into_shards(tokenized, "doc_id").mapInArrow(
        encode_shard, from_arrow_schema(BLOCKS_SCHEMA)
    )
    blocks.write.options(**BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")
    compute_shard_offsets(_read_blocks(spark, path), col("n_tokens")).write.parquet(
        f"{path}/shards"
    )


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a store into ``DOCUMENTS_SCHEMA`` rows, a few blocks per task. A corrupt block fails the job.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    ``between`` filters to an inclusive range of document ids: blocks outside it are skipped, and decoding starts at
    the nearest checkpoint.
    """
    frequencies = _collect_frequencies(
        spark.read.schema(FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies")
    )
    coder = spark.sparkContext.broadcast(Coder.of(frequencies))
    blocks = _read_blocks(spark, path).join(
        broadcast(spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")), "shard"
    )
    if between:
        blocks = blocks.where(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids = block["doc_ids"].values
            start, stop = (
                _find_id_range(doc_ids, *between) if between else (0, len(doc_ids))
            )
            offsets = sizes_to_offsets(block["lengths"].values.to_numpy())[
                start : stop + 1
            ]
            ids = coder.value.decode(
                block["frame"].as_py(), int(offsets[0]), int(offsets[-1])
            )
            documents = {
                "doc_id": doc_ids[start:stop],
                "start": block["shard_start"].as_py()
                + block["offset"].as_py()
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets - offsets[0]).cast(pa.binary()),
            }
            yield pa.record_batch(documents)

    return blocks.mapInArrow(decode_blocks, DOCUMENTS_SCHEMA)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(BLOCKS_SCHEMA)).parquet(f"{path}/blocks")


def _count_tokens(tokenized: DataFrame, id_type: np.dtype) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            ids = to_ragged_bytes(batch["ids"])[0].view(id_type)
            for start in range(0, len(ids), COUNT_BATCH_SIZE):
                prev_counts = counts
                counts = np.bincount(
                    ids[start : start + COUNT_BATCH_SIZE], minlength=len(counts)
                )
                counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, FREQUENCIES_SCHEMA
    )
    return partial_counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _collect_frequencies(frequencies: DataFrame) -> np.ndarray:
    """Collect token frequencies to the driver as a dense array. The row count is bounded by the vocabulary size."""
    table = frequencies.toArrow()
    tokens = table["token"].to_numpy()
    dense = np.zeros(tokens.max(initial=0) + 1, np.int64)
    dense[tokens] = table["frequency"].to_numpy()
    return dense


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[dict]]:
    rows, size = [], 0
    for row in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        rows.append(row)
        size += len(row["ids"]) or 1
        if size >= block_bytes:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _find_id_range(doc_ids: pa.Array, min_id: int, max_id: int) -> tuple[int, int]:
    """Return the slice bounds of the ids in ``[min_id, max_id]``. ``doc_ids`` must be sorted with nulls first."""
    non_null_ids = pc.drop_null(doc_ids).to_numpy()
    start = int(np.searchsorted(non_null_ids, min_id))
    return doc_ids.null_count + start, doc_ids.null_count + max(
        start, int(np.searchsorted(non_null_ids, max_id, "right"))
    )
