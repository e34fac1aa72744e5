"""Byte-level BPE encoding and decoding that splits texts into independently encodable fragments.

No token can span two bytes that are never adjacent in any vocabulary token, so such a pair is a guaranteed token
boundary. Splitting at these boundaries and at the pre-tokenizer's word boundaries yields short, highly repetitive
fragments. Each distinct fragment in a batch is encoded once, and a text's tokens are its fragments' tokens in order.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.ragged import Ragged, run_start_mask
from martwright.llm.texts import (
    SLICE_BYTES,
    Columns,
    code_points,
    slice_by_size,
    translate,
    with_text_metrics,
)
from martwright.llm.vocabulary import Vocabulary

# Larger than the default slice size, because fragments deduplicate better in larger batches.
_ENCODE_BATCH_SIZE = 2 << 20

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, plus the round-tripped ``decoded_text`` if ``decoded`` is set.

    The ids match the tokenizers library without added special tokens, truncation or padding. A special token that
    appears literally in a text is encoded as that token. A null or empty text has no tokens. Does not shuffle.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        ids = encode_texts(texts.to_pylist(), vocabulary)
        columns = {"token_ids": ids.to_lists(), "n_tokens": ids.lengths()}
        return (
            columns | {"decoded_text": decode_ids(ids, vocabulary)}
            if decoded
            else columns
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded_text string" if decoded else ""
    )
    return with_text_metrics(docs, compute_metrics, schema, _ENCODE_BATCH_SIZE)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add only the ``n_tokens`` column of ``encode``, which avoids serializing the ids back to Spark."""

    def compute_metrics(texts: pa.Array) -> Columns:
        return {"n_tokens": encode_texts(texts.to_pylist(), vocabulary).lengths()}

    return with_text_metrics(docs, compute_metrics, "n_tokens long", _ENCODE_BATCH_SIZE)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_text`` to rows with ``token_ids``.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for rows in slice_by_size(lengths, SLICE_BYTES):
                ids = Ragged.of_lengths(
                    id_lists[rows].flatten().fill_null(-1).to_numpy(), lengths[rows]
                )
                yield pa.array(decode_ids(ids, vocabulary), pa.string())

    return encoded_df.withColumn("decoded_text", decode_udf("token_ids"))


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each text."""
    longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    split_texts = [special_pattern.split(text) for text in texts]
    ids = _encode_ordinary(
        [part for parts in split_texts for part in parts[::2]], vocabulary
    )

    # Every ordinary part except the last one in a text is followed by a special token.
    part_ends = Ragged.of_lengths(
        ids.bounds[1:], [len(parts) // 2 + 1 for parts in split_texts]
    )
    special_ids = [
        vocabulary.specials[part] for parts in split_texts for part in parts[1::2]
    ]
    values = np.insert(
        ids.values, np.delete(part_ends.values, part_ends.bounds[1:] - 1), special_ids
    )
    return Ragged(
        values,
        ids.bounds[part_ends.bounds] + part_ends.bounds - np.arange(len(texts) + 1),
    )


def decode_ids(ids: Ragged, vocabulary: Vocabulary) -> list[str]:
    """Decode each row of token ids to text."""
    valid_ids = ids.where((ids.values >= 0) & (ids.values < len(vocabulary.tokens)))
    data = Ragged.of_bytes(vocabulary.tokens.to_binary().take(valid_ids.values))
    return [
        str(row, "utf-8", "replace")
        for row in Ragged(data.values, data.bounds[valid_ids.bounds]).rows()
    ]


def forced_token_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the bytes that must start a token, because no token has them right after the preceding byte."""
    is_boundary = np.ones(len(data), bool)
    is_boundary[1:] = ~vocabulary.inner_pairs.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    return is_boundary


def word_start_mask(texts: Ragged) -> np.ndarray:
    """Return a mask of the characters that start a byte-level pre-tokenizer word. Merges never cross these boundaries.

    A word is a contraction or a run of letters, numbers, whitespace or other characters. The last whitespace character
    before a word is split from its run: a plain space is prepended to that word, and any other forms its own word.
    """
    codepoints = texts.values
    char_classes = translate(
        codepoints, partial(_kind, ByteLevel(add_prefix_space=False)), np.uint8
    )
    is_text_boundary = np.zeros(len(codepoints) + 1, bool)
    is_text_boundary[texts.bounds] = True
    is_start = np.append(run_start_mask(char_classes), True) | is_text_boundary

    spaces_before_word = np.flatnonzero(
        (char_classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[spaces_before_word] = True
    is_start[spaces_before_word + 1] = codepoints[spaces_before_word] != ord(" ")

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[codepoints[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _kind(pre_tokenizer: ByteLevel, character: str) -> int:
    """Return a character's class by probing the pre-tokenizer, whose Unicode tables differ from Python's."""
    for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _SPACE


def _encode_ordinary(texts: list[str], vocabulary: Vocabulary) -> Ragged:
    data = Ragged.of_bytes(pa.array(texts, pa.large_string()))
    is_boundary = forced_token_boundaries(data.values, vocabulary)
    is_boundary[(data.values & 0xC0) != 0x80] |= word_start_mask(code_points(texts))
    starts = np.flatnonzero(is_boundary)
    fragments = (
        Ragged(data.values, np.append(starts, len(is_boundary)))
        .to_binary()
        .dictionary_encode()
    )
    ids = vocabulary.merge(Ragged.of_bytes(fragments.dictionary)).take(
        fragments.indices.to_numpy()
    )
    return Ragged(ids.values, ids.bounds[np.searchsorted(starts, data.bounds)])
