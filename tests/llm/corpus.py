"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces  ",
    "line\r\nends\n\nhere\n",
    "no break spaces\x1c\x85",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße ́",
    "漢字かな 🙂👩‍👩‍👧 \U0010ffff \x00�",
    "▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|>x<|startoftext|>",
    "it's 12345 they'RE #*$%&|<> ...",
    "12 34 !!",
    "same same same same same same same",
    "same same same same same same same",
]

LONG_TEXTS = [
    "many words in a row " * 20_000,
    "a" * 40_000,
    " " * 20_000 + "x",
    "thehandwrittenéword" * 2_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts with sequential IDs starting at 0."""
    return frame(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name contains a dot."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def read_sorted_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    table = parquet.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
