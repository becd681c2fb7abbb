"""Predefined queries that apply the operators to the tables in a data directory, some with reference SQL."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    floor,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from queuetide.llm import (
    context_mixing,
    language_id,
    packing,
    quality_rules,
    sentencepiece_bpe,
    token_store,
    word_unigrams,
)
from queuetide.llm.jaccard_join import JaccardJoin
from queuetide.llm.lattice import PieceTrie
from queuetide.llm.line_dedup import remove_duplicate_blocks
from queuetide.llm.style_tree import extract_main_text
from queuetide.llm.tokens import TextEncoder, tokenize
from queuetide.llm.vector_search import top_inner_products
from queuetide.operators.skew import lookup_join
from queuetide.session import materialize, new_work_dir_path
from queuetide.sources.tables import table_path

END_OF_DOCUMENT = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_word_encoder() -> TextEncoder:
    """Load the tokenizer used for training sequences."""
    return TextEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT, by_word=True
    )


def load_multilingual_vocabulary() -> PieceTrie:
    """Load the vocabulary used for language identification."""
    return PieceTrie.from_rank_file(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def held_out(n_folds: int) -> Column:
    """Return a predicate selecting the one fold of ``n_folds`` excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into sequences of 512 to 8,192 tokens and return the placement of each chunk."""
    return packing.pack(tokenize(read_documents(spark, data_dir), load_word_encoder()))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, read it back, and return each document's offset, length and checksum."""
    path = new_work_dir_path(spark, "token-store")
    token_store.write_tokens(read_documents(spark, data_dir), path, load_word_encoder())
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of four folds held out."""
    documents = read_documents(spark, data_dir).withColumn("held_out", held_out(4))
    model = language_id.train(
        documents.filter(~col("held_out")), load_multilingual_vocabulary()
    )
    return language_id.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(
        spark.read.parquet(table_path(data_dir, "pages")).select(
            "page_id", "url", "html"
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return the top 20 others by inner product, with components quantized to units of 1/64."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    quantized = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * 64)),
    )
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, item.vec_id, list_dot_product(query.vector, item.vector)::BIGINT AS score
    FROM vectors query JOIN vectors item ON query.vec_id <> item.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pass/fail result and violated rules. ``base_failed`` flags short or repetitive text."""
    return quality_rules.apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, decode them, and return digests of the ids and the decoded text."""
    model_file = get_tokenizer_path("piece_bpe_32k.model")
    return sentencepiece_bpe.encode(
        read_documents(spark, data_dir), model_file, decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and word unigram models.

    Both are trained with one of seven folds held out. They score in separate passes, so an executor never holds both.
    """
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    documents = read_documents(spark, data_dir).select(
        join_key, "doc_id", "text", held_out(7).alias("held_out")
    )
    train_documents = documents.filter(~col("held_out"))
    word_counts = word_unigrams.count_words(train_documents)
    mixing_scores = context_mixing.score(
        documents, context_mixing.train(train_documents)
    ).select("key", "score", "bits_per_byte")
    scores_by_key = materialize(mixing_scores.dropDuplicates(["key"]), "mixed-scores")
    scored = lookup_join(
        word_unigrams.score(documents, word_counts), scores_by_key, ["key"]
    )
    train_tokens = lit(word_counts.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that already appear in an earlier document."""
    return remove_duplicate_blocks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
