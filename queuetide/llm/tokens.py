"""Token ids of whole texts, by a tokenizer file of the tokenizers library."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from queuetide.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    text_or_empty,
    with_computed_columns,
)
from queuetide.llm.words import Words

# Letters that need no normalisation but lower-casing, then ASCII marks that start no contraction or special token.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿА-я]+)(?P<marks>[!-&(-/:;=-@]*)$"

# Byte-level vocabularies spell a byte as its Latin-1 character, and the unprintable ones from U+0100 on.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + place for place, byte in enumerate(_UNPRINTABLE)}

_PROBE_TEXT = "  The ÉCOLE's  Straße,\tЖизнь!? naïve: (12.5%)\n\nend. "


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer, and the id that ends each document.

    ``by_word`` is for a byte-level tokenizer that lower-cases, drops white space and parts letters from punctuation.
    It gives the same ids about ten times faster: each distinct word of a batch is encoded once, and plain letters go
    straight to the tokenizer's model. A tokenizer that fails a probe of this is refused with ``ValueError``.
    """

    definition: str
    end_id: int | None = None
    by_word: bool = False

    def __post_init__(self):
        if self.by_word:
            probe = pa.array([_PROBE_TEXT])
            if list(self.encode(probe)) != list(
                TextEncoder(self.definition, self.end_id).encode(probe)
            ):
                raise ValueError("this tokenizer cannot encode by word")

    @classmethod
    def from_file(
        cls, path: str, end_id: int | None = None, by_word: bool = False
    ) -> "TextEncoder":
        """Read the file here, so that executors need no copy of it."""
        return cls(Path(path).read_text("utf-8"), end_id, by_word)

    def id_type(self) -> np.dtype:
        """The narrowest little-endian integer that holds all ids."""
        largest = max(
            *Tokenizer.from_str(self.definition).get_vocab().values(), self.end_id or 0
        )
        return np.dtype("<u2" if largest < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of the texts, without the tokenizer's own special tokens, a few texts at a time."""
        # A task owns one core, not the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        units = (
            Words.split(texts)
            if self.by_word
            else Words.of(texts, np.arange(len(texts) + 1))
        )
        per_unit = (
            _encode_words(tokenizer, units.distinct)
            if self.by_word
            else _encode_deduplicated(_encode_texts, tokenizer, units.distinct)
        )
        return (
            part.concatenate(per_unit, self.end_id) for part in units.text_portions()
        )


def tokenize(
    documents: DataFrame, encoder: TextEncoder, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``ids``, a binary of that many integers of the encoder's ``id_type``.

    A null text is empty. Other columns pass through, unless a new one takes their name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoder)
    id_type = encoder.id_type()

    def compute(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for ids in shared.value.encode(texts):
            yield [
                ids.value_lengths(),
                to_binary_array(
                    ids.values.to_numpy().astype(id_type), ids.offsets.to_numpy()
                ),
            ]

    return with_computed_columns(
        documents, text_or_empty(text), "n_tokens long, ids binary", compute
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    plain = pc.extract_regex(words, _PLAIN_WORD)
    letters = _encode_deduplicated(
        _letter_ids,
        tokenizer,
        pc.utf8_lower(pc.struct_field(plain, "letters").fill_null("")),
    )
    rests = _encode_deduplicated(
        _encode_texts, tokenizer, pc.coalesce(pc.struct_field(plain, "marks"), words)
    )
    alternating = pa.concat_arrays([letters, rests]).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )
    return to_list_array(alternating.values, alternating.offsets.to_numpy()[::2])


def _encode_deduplicated(
    encode: Callable[[Tokenizer, list[str]], pa.ListArray],
    tokenizer: Tokenizer,
    texts: pa.Array,
) -> pa.ListArray:
    units = Words.of(texts, np.arange(len(texts) + 1))
    encoded = [
        encode(tokenizer, part.to_pylist()) for part in units.distinct_portions()
    ]
    return pa.concat_arrays(encoded).take(units.indices)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _letter_ids(tokenizer: Tokenizer, runs: list[str]) -> pa.ListArray:
    merge = tokenizer.model.tokenize
    ids = []
    sizes = []
    for run in runs:
        tokens = merge(
            run
            if run.isascii()
            else run.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        ids += [token.id for token in tokens]
        sizes.append(len(tokens))
    return to_list_array(np.array(ids, np.int32), sizes_to_offsets(sizes))
