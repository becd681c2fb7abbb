import random
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from queuetide.llm import queries
from queuetide.llm.sentencepiece_bpe import PieceModel, decode, encode
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import frame

MODEL_PATH = queries.get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    for row, document in zip(
        collect_sorted(queries.piece_round_trip(spark, sample_dir)),
        read_sorted_rows(sample_dir),
        strict=True,
    ):
        ids = REFERENCE_TOKENIZER.encode(document["text"], add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert (
            row.decoded_sha256
            == sha256(REFERENCE_TOKENIZER.decode(ids).encode()).hexdigest()
        )


def test_edge_case_and_long_texts_match_reference_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    rows = collect_sorted(
        encode(
            with_conflicting_columns(documents(spark, texts), "ids", "Decoded"),
            MODEL_PATH,
            decoded=True,
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == REFERENCE_TOKENIZER.encode(text or "", add_eos=True)
        assert row.decoded == REFERENCE_TOKENIZER.decode(row.ids)


def test_encoding_random_pieces_and_whitespace_matches_reference_tokenizer():
    rng = random.Random(1)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(i)
        for i in range(REFERENCE_TOKENIZER.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        "".join(rng.choice(" a-=\r\n▁") * rng.randrange(40) for _ in range(5))
        for _ in range(2000)
    ]
    texts += ["".join(rng.choices(pieces, k=600)).replace("▁", "") for _ in range(5)]
    encoded = pa.concat_arrays(
        list(PieceModel(MODEL_PATH).encode(pa.array(texts), add_end=False))
    )
    assert encoded.to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_decoding_random_ids_matches_reference_tokenizer(spark):
    rng = random.Random(2)
    edge_case_ids = [
        0,
        1,
        2,
        *REFERENCE_TOKENIZER.encode("Ａ  a"),
        *(3 + byte for byte in "é▁ ".encode()),
        28705,
    ]
    id_lists = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(3000)]
    id_lists += [rng.choices(range(32_000), k=20) for _ in range(200)]
    rows = collect_sorted(
        decode(
            frame(spark, "doc_id long, ids array<int>", enumerate([*id_lists, None])),
            MODEL_PATH,
        )
    )
    assert [row.decoded for row in rows] == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in [*id_lists, None]
    ]


def test_decode_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="not in the model"):
        PieceModel(MODEL_PATH).decode(pa.array([[32_000]]))


def test_handles_empty_input_and_all_empty_texts(spark):
    assert encode(documents(spark, []), MODEL_PATH).collect() == []
    assert [
        row.ids
        for row in encode(
            documents(spark, [None, ""]), MODEL_PATH, add_end=False
        ).collect()
    ] == [[], []]
