"""Edge-case tests for word splitting, line splitting and time bucketing."""

import io
from datetime import date, datetime, timezone
from itertools import product

from pyspark.sql.functions import create_map, lit, unix_millis

from queuetide.functions import attributes, text, times
from queuetide.operators.counting import explode_sliding_windows
from tests.support import assert_rows, at, evaluate, frame

WORD_SPLIT_CASES = {
    None: [],
    "": [""],
    ":": [],
    ":::": [],
    "a": ["a"],
    "a::b": ["a", "", "b"],
    "a::": ["a"],
    "::a:b::": ["", "", "a", "b"],
    "red red green": ["red red green"],
    '{"k": 69}': ['{"k"', " 69}"],
    "a:\n": ["a", "\n"],
    "a：b": ["a：b"],
}


def generate_all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_word_split_edge_cases(spark):
    assert evaluate(spark, text.words, WORD_SPLIT_CASES) == list(
        WORD_SPLIT_CASES.values()
    )


def test_word_split_matches_java_split(spark):
    texts = generate_all_texts("a: ", 4)
    colon_pattern = spark._jvm.java.util.regex.Pattern.compile(":")
    assert evaluate(spark, text.words, texts) == [
        list(colon_pattern.split(body)) for body in texts
    ]


def test_line_split_matches_universal_newlines(spark):
    texts = [*generate_all_texts("a\r\n", 5), "a\u2028b\x0b\x85c\n"]
    expected = [
        [line.removesuffix("\n") for line in io.StringIO(body, newline=None)]
        for body in texts
    ]
    assert evaluate(spark, text.lines, [None, *texts]) == [[], *expected]


def test_word_split_does_not_truncate_long_text(spark):
    (words,) = evaluate(spark, text.words, ["x:" * 150_000 + "last"])
    assert (len(words), words[-1]) == (150_001, "last")


def test_folder_names_are_sanitized(spark):
    assert evaluate(spark, text.folder_name, ["jobs", "", "../é=%", "x" * 300]) == [
        "jobs",
        "_",
        "..____",
        "x" * 80,
    ]


def test_sent_timestamp_accepts_only_up_to_13_ascii_digits(spark):
    def parse_sent_ms(value):
        return unix_millis(attributes.sent_at(create_map(lit("SentTimestamp"), value)))

    invalid = [None, "", "-5", "+5", "5 ", "5\n", "5.0", "٥", "1" * 14]
    assert evaluate(spark, parse_sent_ms, ["0", "007", "9" * 13, *invalid]) == [
        0,
        7,
        10**13 - 1,
    ] + [None] * len(invalid)


def test_time_buckets_round_down_before_and_after_epoch(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=timezone.utc)

    df = frame(
        spark,
        "time timestamp",
        [(utc(1969, 12, 31, 23, 59, 59, 999_999),), (at(3599.999999),), (at(3600),)],
    )
    assert_rows(
        df.select(
            times.floor_time(df["time"], times.BATCH_SECONDS),
            times.utc_date(df["time"]),
        ),
        [
            (utc(1969, 12, 31, 23, 59, 55), date(1969, 12, 31)),
            (at(3595), date(2025, 3, 11)),
            (at(3600), date(2025, 3, 12)),
        ],
    )


def test_sliding_windows_are_start_inclusive_and_end_exclusive(spark):
    df = frame(spark, "received_at timestamp", [(at(3),), (at(4.999999),), (at(5),)])
    expected = [
        (at(3), at(0)),
        (at(3), at(3)),
        (at(4.999999), at(0)),
        (at(4.999999), at(3)),
        (at(5), at(3)),
    ]
    assert_rows(explode_sliding_windows(df), expected)
