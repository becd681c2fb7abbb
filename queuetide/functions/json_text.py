"""Arrow-batched JSON compaction and path counting, which Spark's built-in functions cannot express.

Spark's variant type loses member order, which published bodies must preserve, and cannot be traversed to an arbitrary
depth in one pass. These helpers use Python's ``json`` module instead. It rejects very long numbers and deep nesting,
so numbers are passed through as marker-prefixed strings and deeply nested documents are split into shallow parts.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal, DecimalException
from typing import NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, try_validate_utf8

PATH_COUNTS_SCHEMA = "json_path string, json_type string, n bigint, texts bigint"

MAX_PART_DEPTH = 200
MAX_BATCH_PATH_CHARS = 16 << 20

# Integers with more trailing zeros than fit in a message stay in exponent notation, which preserves their value.
MAX_TRAILING_ZEROS = 256 << 10

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])')
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}


def compact_json(text: Column) -> Column:
    """Minify JSON by removing whitespace and unnecessary escapes. Return null unless the text is one valid JSON value.

    Member order is preserved, and duplicate keys keep their last value. Numbers keep their exact value: integers are
    written as plain digits, others in their shortest decimal form. Compaction is idempotent.
    """

    @arrow_udf("string")
    def compact(texts: pa.Array) -> pa.Array:
        return pa.array(map(_JsonCompactor(), texts.to_pylist()), pa.string())

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for a filter on its result.
    return compact.asNondeterministic()(try_validate_utf8(text))


def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial value and document counts per JSON path and type, for use with ``mapInArrow``."""
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    marker = uuid.uuid4().hex
    for batch in batches:
        value_counts = Counter()
        document_counts = Counter()
        for text in batch.column(0).to_pylist():
            try:
                parts = {
                    name: decoder.decode(part)
                    for name, part in _split_by_depth(text or "", marker).items()
                }
            except ValueError:
                continue
            typed_paths = list(_iter_paths(parts.pop(marker), parts))
            value_counts.update(typed_paths)
            document_counts.update(set(typed_paths))
        rows, path_chars = [], 0
        while value_counts:
            (path, json_type), count = value_counts.popitem()
            rows.append(
                (
                    _encode_utf8(path).decode(),
                    json_type,
                    count,
                    document_counts.pop((path, json_type)),
                )
            )
            path_chars += len(path)
            if path_chars >= MAX_BATCH_PATH_CHARS or not value_counts:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)],
                    ["json_path", "json_type", "n", "texts"],
                )
                rows, path_chars = [], 0


class _JsonCompactor:
    def __init__(self):
        self._mark = uuid.uuid4().hex
        number_marker = uuid.uuid4().hex
        self._placeholder = re.compile(rf'\["({self._mark}\d+)"\]')
        self._marked_number = re.compile(rf'"{number_marker}([^"]+)"')
        self._encoder = json.JSONEncoder(
            ensure_ascii=False, check_circular=False, separators=(",", ":")
        )
        self._decoder = json.JSONDecoder(
            parse_int=lambda literal: number_marker
            + ("0" if literal == "-0" else literal),
            parse_float=lambda literal: number_marker + _normalize_number(literal),
            parse_constant=_reject_constant,
        )

    def __call__(self, text: str | None) -> bytes | None:
        compacted_parts = {}
        try:
            for name, part in _split_by_depth(text or "", self._mark).items():
                compacted = self._encoder.encode(self._decoder.decode(part))
                compacted_parts[name] = self._placeholder.sub(
                    lambda match: compacted_parts.pop(match[1]), compacted
                )
        except ValueError:
            return None
        return _encode_utf8(
            "".join(self._marked_number.split(compacted_parts[self._mark]))
        )


def _split_by_depth(text: str, marker: str) -> dict[str, str]:
    """Extract arrays and objects at every ``MAX_PART_DEPTH`` nesting levels, leaving ``["NAME"]`` placeholders.

    Return the parts keyed by name, innermost first, with the root under ``marker``. All are valid JSON if the input is.
    """
    if text.count("[") + text.count("{") < MAX_PART_DEPTH:
        return {marker: text}
    parts, stack, depth, offset = {}, [[]], 0, 0
    for match in _STRING_OR_BRACKET.finditer(text):
        depth += bool(match[1])
        if match.lastindex and depth > 0 and depth % MAX_PART_DEPTH == 0:
            split_pos = match.start() if match[1] else match.end()
            stack[-1].append(text[offset:split_pos])
            offset = split_pos
            if match[1]:
                stack.append([])
            else:
                name = f"{marker}{len(parts)}"
                parts[name] = "".join(stack.pop())
                stack[-1].append(f'["{name}"]')
        depth -= bool(match[2])
    if depth:
        raise ValueError("the brackets don't match")
    return parts | {marker: "".join(stack[0]) + text[offset:]}


def _iter_paths(root: object, parts: dict[str, object]) -> Iterator[tuple[str, str]]:
    stack = [("$", root)]
    while stack:
        path, value = stack.pop()
        if parts and type(value) is list and len(value) == 1 and type(value[0]) is str:
            value = parts.get(value[0], value)
        value_type = type(value)
        yield path, _TYPE_NAMES.get(value_type, "null")
        if value_type is dict:
            stack += [(f"{path}.{name}", member) for name, member in value.items()]
        elif value_type is list:
            stack += [(f"{path}[]", element) for element in value]


def _encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, escaping unpaired surrogates because they have no UTF-8 encoding."""
    return text.encode("utf-8", "backslashreplace")


def _normalize_number(literal: str) -> str:
    try:
        value = Decimal(literal).normalize(
            Context(prec=MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX)
        )
    except DecimalException:
        return literal
    if not value:
        return "0"
    return (
        format(value, "f")
        if 0 <= value.as_tuple().exponent <= MAX_TRAILING_ZEROS
        else str(value).lower()
    )


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")
