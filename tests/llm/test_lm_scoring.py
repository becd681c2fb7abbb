import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from queuetide.llm import (
    bit_contexts,
    context_mixing,
    queries,
    stored_odds,
    word_unigrams,
)
from queuetide.llm.mixer import Mixer
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted,
    documents,
    generate_text,
    read_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame


def tokens_of(text: str | None) -> list[str | None]:
    return [*split_words(ascii_lower(text)), None]


def assert_base_scores(rows: list, texts: list, training_texts: list) -> None:
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 1) / total) for token in tokens)
        )


def generate_phrases(seed: int, n_phrases: int) -> str:
    """Generate text by sampling from a fixed set of three-word phrases."""
    rng = random.Random(seed)
    return " ".join(generate_text(rng.randrange(40), 3) for _ in range(n_phrases))


def test_scores_sample_documents(spark, sample_dir):
    rows = collect_sorted(queries.language_model_scores(spark, sample_dir))
    texts = [row["text"] for row in read_sorted_rows(sample_dir)]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert_base_scores(
        rows, texts, [text for text, row in zip(texts, rows) if not row.held_out]
    )
    held_out = " ".join(
        ascii_lower(text) for text, row in zip(texts, rows) if row.held_out
    ).encode()
    bits = -sum(row.score for row in rows if row.held_out) / math.log10(2)
    assert bits < 0.75 * 8 * len(zlib.compress(held_out, 9))


def test_context_mixing_beats_unigram_baseline_on_larger_held_out_set(spark):
    scored_df = queries.language_model_scores(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    )
    mixing_score, unigram_score = (
        scored_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert mixing_score > unigram_score


def test_scores_rows_with_null_and_duplicate_ids_independently(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, "b c"),
        (1, "a"),
        (1, "a"),
        (1, "b c"),
        (None, None),
        (3, ""),
    ]
    frame(spark, "doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored_rows = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in scored_rows) == Counter(
        (doc_id, len(tokens_of(text))) for doc_id, text in rows
    )
    assert len({(row.n_tokens, round(row.score, 4)) for row in scored_rows}) == 3


@pytest.mark.parametrize("max_broadcast", [0, 6, 1000])
def test_unigram_scores_are_independent_of_broadcast_threshold(spark, max_broadcast):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, "unseen A"]
    training_texts = [*EDGE_CASE_TEXTS[:10], LONG_TEXTS[0]]
    docs_df = with_conflicting_columns(documents(spark, texts), "word", "n", "N_KNOWN")
    scored_df = word_unigrams.score(
        docs_df,
        word_unigrams.count_words(documents(spark, training_texts)),
        max_broadcast,
    )
    assert_base_scores(collect_sorted(scored_df), texts, training_texts)


def test_next_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    table = bit_contexts.log_odds(
        rng.geometric(0.2, (bit_contexts.slot_offsets(8)[-1] + 17) * 16) - 1
    )
    prefix = generate_text(1, 120).encode()

    def compute_loss(stream: bytes) -> float:
        mixer = Mixer.untrained()
        return sum(
            float(mixer.advance(table, step, 0.01)[0])
            for step in bit_contexts.iter_steps([stream], 8)
        )

    assert sum(
        math.exp(compute_loss(prefix) - compute_loss(prefix + bytes([byte])))
        for byte in range(256)
    ) == pytest.approx(1, 1e-3)


def test_word_order_mixer_training_and_adaptation_each_reduce_loss(spark):
    model = context_mixing.train(
        documents(spark, [generate_phrases(seed, 60) for seed in range(300)])
    )
    fluent_text = generate_phrases(-1000, 200)
    texts = pa.array(
        [
            fluent_text,
            " ".join(random.Random(1).sample(fluent_text.split(), 600)),
            generate_text(1000, 600),
        ]
    )
    losses = model.measure(texts)[1]
    untrained_model = context_mixing.MixingModel(model.table, Mixer.untrained())
    assert losses[0] < 0.5 * losses[1] < 0.5 * losses[2]
    assert losses[0] < untrained_model.measure(texts)[1][0]
    assert losses[2] < model.measure(texts, rate=0)[1][2]
    assert (
        sum(map(len, model.table.stripes.values())) < model.table.unpack().nbytes / 10
    )


def test_edge_case_and_long_text_scores_are_independent_of_batching(spark):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    model = context_mixing.train(documents(spark, texts))
    rows = collect_sorted(
        context_mixing.score(
            with_conflicting_columns(documents(spark, texts), "Score", "bits_per_byte"),
            model,
        )
    )
    for row, text in zip(rows, texts, strict=True):
        (n_bytes,), (loss,) = model.measure(pa.array([text or ""]))
        assert n_bytes == len(" ".join(split_words(text)).encode()) + 1
        assert (
            row.score == pytest.approx(-loss / math.log(10))
            and row.score < 0 < row.bits_per_byte
        )


@pytest.mark.parametrize("n_training", [0, 100])
def test_context_mixing_scores_are_independent_of_broadcast_threshold(
    spark, n_training
):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXTS[1],
        *(generate_phrases(seed, 60) for seed in range(120)),
    ]
    training_df = documents(spark, texts[:n_training])
    docs_df = with_conflicting_columns(documents(spark, texts), "Score", "part")
    join_model, broadcast_model = (
        context_mixing.train(training_df, bits) for bits in (10, 21)
    )
    assert join_model.table.slot_bits == broadcast_model.table.slot_bits
    for join_row, broadcast_row in zip(
        *(
            collect_sorted(context_mixing.score(docs_df, model))
            for model in (join_model, broadcast_model)
        ),
        strict=True,
    ):
        assert join_row.asDict() == pytest.approx(broadcast_row.asDict())


@pytest.mark.parametrize("slot_bits", [8, 23, 31])
def test_count_keys_matches_per_byte_counts(slot_bits):
    # Synthetic data: randomly ordered whitespace and control characters, and a word longer than one batch.
    noise = [
        "".join(random.Random(size).choices("aB\0\x1cé \n\t\r\v\f", k=size))
        for size in range(60)
    ]
    long_word = "xy" * (bit_contexts.MAX_BATCH_BYTES // 2 + 9)
    for texts in (
        [""],
        ["one"],
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            *noise,
            long_word,
            generate_text(1, 5000),
        ],
    ):
        groups = list(bit_contexts.group_by_length(pa.array(texts)))
        for indices, streams in groups:
            assert streams == [
                b" ".join(texts[index].encode().lower().split()) + b"\n"
                for index in indices
            ]
        step_keys = [
            step.keys[:, step.live]
            for _, streams in groups
            for step in bit_contexts.iter_steps(streams, slot_bits)
        ]
        expected = np.unique(np.concatenate(step_keys, axis=None), return_counts=True)
        assert sorted(
            zip(*bit_contexts.count_keys(pa.array(texts), slot_bits))
        ) == list(zip(*expected))


@pytest.mark.alone
def test_partitions_share_lookup_requests_without_changing_scores(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    max_request_counts = []
    original_fetch = stored_odds.StoredOdds.fetch

    def counting_fetch(table, requests):
        max_request_counts.append(
            requests.groupBy("stripe").count().groupBy().max("count").first()[0]
        )
        return original_fetch(table, requests)

    texts = [generate_text(seed, 100) for seed in range(40 * parallelism)]
    monkeypatch.setattr(
        context_mixing, "PART_BYTES", sum(map(len, texts)) // (4 * parallelism)
    )
    monkeypatch.setattr(stored_odds.StoredOdds, "fetch", counting_fetch)
    training_df = documents(spark, texts)
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    join_rows, broadcast_rows = (
        collect_sorted(
            context_mixing.score(docs_df, context_mixing.train(training_df, bits))
        )
        for bits in (10, 21)
    )
    assert join_rows == broadcast_rows
    assert max_request_counts == [parallelism, parallelism]


@pytest.mark.alone
def test_model_table_scales_beyond_task_memory(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "SLOTS_PER_ROOT_BYTE", 1 << 26)
    model = context_mixing.train(documents(spark, ["one two three"] * 30))
    assert model.table.slot_bits == 31
    seen, unseen = collect_sorted(
        context_mixing.score(documents(spark, ["one two three", "quick jump"]), model)
    )
    assert seen.bits_per_byte < 1 < unseen.bits_per_byte


def test_mixer_trains_on_all_texts(spark):
    texts = [generate_text(seed, 3) for seed in range(2500)]
    model = context_mixing.train(documents(spark, texts))
    slot_bits = model.table.slot_bits
    counts = np.zeros(len(model.table.unpack()), np.int64)

    def build_steps(batch: list[str]) -> list:
        groups = reversed(list(bit_contexts.group_by_length(pa.array(sorted(batch)))))
        return [
            step
            for _, streams in groups
            for step in bit_contexts.iter_steps(streams, slot_bits)
        ]

    for step in build_steps(texts):
        np.add.at(counts, step.cells[:, step.live], 1)
    log_odds = bit_contexts.log_odds(counts, left_out=1)
    learned_weights = []
    assignments = (
        documents(spark, texts)
        .selectExpr("text", f"pmod(hash(text), {context_mixing.MIN_PARTS})")
        .collect()
    )
    partitions = [
        sorted(text for text, partition_id in assignments if partition_id == index)
        for index in range(context_mixing.MIN_PARTS)
    ]
    for subset in (
        partition[offset::2] for partition in partitions for offset in (0, 1)
    ):
        mixer = Mixer.untrained()
        for step in build_steps(subset):
            mixer = mixer.spread(len(step.live))
            mixer.advance(log_odds, step, context_mixing.TRAINING_RATE)
        learned_weights.append(mixer.spread(1).weights)
    assert model.mixer.weights == pytest.approx(
        np.mean(learned_weights, axis=0), abs=1e-6
    )


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, ["ab"])
    model = context_mixing.train(empty_df)
    counts = word_unigrams.count_words(empty_df)
    assert context_mixing.score(docs_df, model).first().bits_per_byte == pytest.approx(
        8
    )
    assert word_unigrams.score(docs_df, counts).collect() == [(0, 2, 0, 0.0)]
    assert (
        word_unigrams.score(context_mixing.score(empty_df, model), counts).collect()
        == []
    )
