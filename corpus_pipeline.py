"""Build packed training sequences from a raw corpus.

The stages are language identification, quality filtering, line deduplication, near-duplicate removal and packing.
Each stage reads the full output of the previous one. All stages except the last preserve their input columns,
including extra columns with any name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, lit, row_number, struct, when, xxhash64

from queuetide.llm import language_fit, language_id, packing, quality_rules
from queuetide.llm.batches import temp_column_name
from queuetide.llm.jaccard_join import JaccardJoin
from queuetide.llm.line_dedup import remove_duplicate_blocks
from queuetide.llm.queries import (
    load_multilingual_vocabulary,
    read_documents,
    load_word_encoder,
)
from queuetide.llm.tokens import tokenize
from queuetide.session import build_session, scratch_space, new_work_dir_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and keep the documents whose language it identifies.

    Texts that are null, contain no letters or match no single language are dropped. A text matches if its
    per-character fit is comparable to that of the language's training documents, which excludes gibberish and unseen
    languages. This threshold does not apply to languages with very few labelled texts. Rows are not dropped for a null
    or incorrect ``lang``, but if there are no labels at all, no language is learned and the result is empty.
    """
    vocabulary = load_multilingual_vocabulary()
    model = language_id.train(docs, vocabulary)
    median_fits = language_fit.compute_median_fits(docs, vocabulary)
    scored_docs = language_fit.check_language_fit(
        _with_row_struct(docs), model, median_fits
    )
    return scored_docs.filter(
        col("fits") & (col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule. Null and empty texts count as too short."""
    return (
        quality_rules.apply_rules(_with_row_struct(docs)).filter("kept").select("row.*")
    )


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller id, and update ``n_chars``.

    Documents with all lines removed are dropped. Documents with no lines removed pass through unchanged, even if
    their id or text is null.
    """
    row_metadata = struct("*").withField("text", lit("")).alias("row")
    deduped_docs = remove_duplicate_blocks(docs.select("doc_id", "text", row_metadata))
    is_modified = col("n_removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped_docs.filter(~is_modified | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, then deduplicate by id and text.

    Documents with no words or a null id are excluded from clustering.
    """
    duplicates = (
        JaccardJoin(docs).components().filter(col("doc_id") != col("component_id"))
    )
    row_num_col = temp_column_name()
    row_num = row_number().over(
        Window.partitionBy("doc_id", xxhash64("text")).orderBy("lang", "source")
    )
    ranked_docs = docs.join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    ).withColumn(row_num_col, row_num)
    return ranked_docs.filter(col(row_num_col) == 1).drop(row_num_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return packed training sequences with their token ids."""
    return packing.pack_tokens(tokenize(docs, load_word_encoder()))


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_copied_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet and read by the next stage. Outputs are stored in subdirectories named
    after the stages, under ``output_dir`` if given and under the shared checkpoint directory otherwise. A stage's
    intermediate tables are removed as soon as its output is written.
    """
    docs = read_documents(spark, sf_dir)
    base_dir = output_dir or new_work_dir_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct to avoid name collisions with columns an operator adds."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
