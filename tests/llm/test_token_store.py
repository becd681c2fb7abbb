import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from queuetide.llm import queries
from queuetide.llm.rans import Coder, CorruptBlockError, scale_counts
from queuetide.llm.token_store import read_tokens, write_tokens
from queuetide.llm.tokens import TextEncoder
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import frame

WORD_TOKENIZER = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))


def expected_ids(
    text: str | None, tokenizer: Tokenizer = WORD_TOKENIZER, end_id: int = 1
) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


def make_skewed_block(size: int) -> tuple[np.ndarray, Coder]:
    symbols = np.random.default_rng(size).zipf(1.3, size) % 70_000
    return symbols, Coder.of(scale_counts(np.bincount(symbols)))


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir):
    offset = 0
    for row, document in zip(
        collect_sorted(queries.token_store_round_trip(spark, sample_dir)),
        read_sorted_rows(sample_dir),
        strict=True,
    ):
        ids = expected_ids(document["text"])
        assert row == (document["doc_id"], offset, len(ids) // 4, zlib.crc32(ids))
        offset += row.n_tokens


def test_edge_case_rows_round_trip_across_shards_and_blocks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS]),
    ]
    docs_df = with_conflicting_columns(
        frame(session, "doc_id long, text string", rows[::-1]),
        "ids",
        "shard",
        "n_tokens",
    )
    write_tokens(
        docs_df,
        f"{tmp_path}/store",
        queries.load_word_encoder(),
        block_tokens=8,
        lanes=16,
    )
    stored_rows = collect_sorted(read_tokens(session, f"{tmp_path}/store"), "start")
    assert session.read.parquet(f"{tmp_path}/store/shards").count() > 1
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, expected_ids(text)) for doc_id, text in rows
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]


def test_reads_document_range_with_custom_tokenizer_and_32_bit_ids(spark, tmp_path):
    tokenizer_path = queries.get_tokenizer_path("byte_bpe_50k.json")
    texts = [f"  {generate_text(seed, 200)}\n" for seed in range(40)]
    write_tokens(
        documents(spark, texts),
        f"{tmp_path}/store",
        TextEncoder.from_file(tokenizer_path, 70_000),
        5000,
        lanes=2,
    )
    range_rows = collect_sorted(
        read_tokens(spark, f"{tmp_path}/store", between=(7, 22))
    )
    assert range_rows == collect_sorted(read_tokens(spark, f"{tmp_path}/store"))[7:23]
    assert [row.ids for row in range_rows] == [
        expected_ids(text, Tokenizer.from_file(tokenizer_path), 70_000)
        for text in texts[7:23]
    ]


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    fragments = [
        *map(chr, [*range(0x180), *range(0x400, 0x460), 0x301]),
        "'s",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(["Ab", "é", " ", *rng.sample(fragments, 3)], k=6))
        for _ in range(20_000)
    ]
    encoded = pa.concat_arrays(
        list(queries.load_word_encoder().encode(pa.array(texts)))
    )
    assert [np.array(ids, "<u4").tobytes() for ids in encoded.to_pylist()] == list(
        map(expected_ids, texts)
    )
    with pytest.raises(ValueError, match="by word"):
        TextEncoder.from_file(
            queries.get_tokenizer_path("byte_bpe_50k.json"), by_word=True
        )


def test_handles_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), f"{tmp_path}/store", queries.load_word_encoder())
    assert read_tokens(spark, f"{tmp_path}/store").collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 255, 256, 257, 2048, 2049, 50_000])
def test_frame_supports_random_access_decoding(size):
    symbols, coder = make_skewed_block(size)
    encoded = coder.encode(symbols, max_lanes=8)
    for start, stop in [(0, size), (size // 3, size // 2), (size, size)]:
        assert np.array_equal(coder.decode(encoded, start, stop), symbols[start:stop])


def test_frame_size_is_close_to_entropy_bound():
    symbols, coder = make_skewed_block(1 << 20)
    counts = np.unique(symbols, return_counts=True)[1]
    assert (
        8 * len(coder.encode(symbols, 1024))
        < 1.05 * -(counts * np.log2(counts / len(symbols))).sum()
    )


def test_corruption_is_detected_and_isolated_to_its_segment():
    symbols, coder = make_skewed_block(50_000)
    encoded = coder.encode(symbols, max_lanes=8)
    # The frames below are corrupted on purpose.
    bit_flipped = encoded[:-200] + bytes([encoded[-200] ^ 64]) + encoded[-199:]
    assert np.array_equal(coder.decode(bit_flipped, 0, 40_000), symbols[:40_000])
    for corrupted in (
        bit_flipped,
        encoded[:-400],
        encoded[:30],
        b"",
        b"ABCD" + encoded[4:],
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupted, 0, len(symbols))
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        make_skewed_block(1000)[1].decode(encoded, 0, 1)
