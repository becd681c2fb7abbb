import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from queuetide.llm import queries
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def line(seed: int) -> str:
    return " ".join(
        f"the {generate_text(100 * seed + index, 5)}" for index in range(20)
    )


def make_corpus(spark, rows: list[tuple]):
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, lang, "web", len(text or "")) for doc_id, text, lang in rows],
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = [
        f"{line(1)}\n{line(2)}",
        "12 34 56",
        "spam " * 50,
        f"{line(1)}\n{line(2)}",
        f"{line(3)}\n{line(2)}",
        line(4),
        f"{line(4)} edited",
    ]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    (sequence,) = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_outputs = [
        collect_sorted(spark.read.parquet(f"{tmp_path}/out/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [
        *([row.doc_id for row in rows] for rows in stage_outputs),
        sorted(sequence.doc_ids),
    ]
    assert doc_ids_by_stage == [
        [0, 2, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        [0, 4, 5, 6],
        [0, 4, 5],
        [0, 4, 5],
    ]
    assert stage_outputs[3][1] == (4, line(3), "en", "web", len(line(3)))
    tokenizer = Tokenizer.from_str(queries.load_word_encoder().definition)
    pieces = np.split(
        np.frombuffer(sequence.ids, "<u2", sequence.bin_tokens), sequence.offsets[1:]
    )
    assert {
        doc_id: piece.tolist()
        for doc_id, piece in zip(sequence.doc_ids, pieces, strict=True)
    } == {
        row.doc_id: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        for row in stage_outputs[3]
    }


def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(spark):
    edge_case_rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS], 10)
    ]
    rows = [
        (1, line(1), "en"),
        (1, line(1), "en"),
        (None, line(2), "en"),
        (2, line(3), None),
        *edge_case_rows,
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, rows),
        "row",
        "score",
        "kept",
        "n_removed_lines",
        "component_id",
        "n_tokens",
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "")
        clean_rows = [
            row for row in collect_sorted(result_df) if (row.doc_id or 0) < 10
        ]
        assert result_df.dtypes == docs_df.dtypes
        assert [row.doc_id for row in clean_rows] == (
            [None, 1, 2] if name == "near_duplicates" else [None, 1, 1, 2]
        )
        assert {row[5:] for row in clean_rows} == {("extra",) * 7}
    sequences = corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    assert sum(sequence.piece_starts.count(0) for sequence in sequences) == len(rows)


def test_drops_gibberish_and_languages_unseen_in_training(spark, sample_dir):
    sample = [
        row
        for row in read_sorted_rows(sample_dir)
        if len(set(row["text"].split())) >= 30
    ]
    known_lang_rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in sample
        if row["lang"] in ("en", "fr")
    ]
    partly_labelled_rows = [
        (doc_id, text, lang if doc_id % 3 else None)
        for doc_id, text, lang in known_lang_rows
    ]
    unseen_lang_rows = [
        (row["doc_id"], row["text"], None) for row in sample if row["lang"] == "es"
    ]
    # The gibberish and the Russian sentence are synthetic test data.
    outlier_rows = [
        (-1, generate_text(1, 80), "en"),
        (-2, "xqzj kvvw pqgf zzxk", None),
        (-3, "кошка и собака спят дома", None),
    ]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark,
        make_corpus(spark, [*partly_labelled_rows, *unseen_lang_rows, *outlier_rows]),
        "",
    )
    assert unseen_lang_rows and [row.doc_id for row in collect_sorted(filtered_df)] == [
        doc_id for doc_id, _, _ in known_lang_rows
    ]


def test_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
