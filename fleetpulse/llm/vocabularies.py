"""Public tokenizer vocabularies. Files are read on the driver and shipped to executors."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from fleetpulse.llm.texts import (
    to_binary_array,
    join_strings,
    counts_to_offsets,
    ranges,
    slice_batches,
    text_or_empty,
)

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a tokenizer.json; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The native pre-tokenizer overflows its stack on a run of about a million same-class characters.
_LONG_RUN_CHARS = 100_000

# Lookup table of the bytes that cannot start a UTF-8 whitespace character.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)

MODEL_VOCABULARY = "byte_bpe_50k.json"


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, resolving a relative ``path`` against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Load byte-level BPE ranks from a rank or JSON file. Token ids must follow merge order."""
    content = read_vocabulary(path)
    if not path.endswith(".json"):
        pairs = map(bytes.split, content.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}
    tokenizer = json.loads(content)
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(non_printable, start=0x100))
    special_tokens = {token["content"] for token in tokenizer["added_tokens"]}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in tokenizer["model"]["vocab"].items()
        if token not in special_tokens
    }


class BytePairEncoder:
    """Encodes text as token ids, treating special tokens as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        make_encoding = partial(
            tiktoken.Encoding, "", mergeable_ranks=ranks, special_tokens={}
        )
        self._splitting_by = cache(lambda pattern: make_encoding(pat_str=pattern))
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, text: str) -> np.ndarray:
        if len(text) < _LONG_RUN_CHARS or not _has_long_run(text):
            return self._splitting_by(SPLIT_PATTERN).encode_to_numpy(
                text, disallowed_special=()
            )
        encode_piece = self._splitting_by("(?s).+").encode_ordinary
        matches = regex.finditer(SPLIT_PATTERN, text)
        return np.fromiter(
            (token for m in matches for token in encode_piece(m[0])), np.uint32
        )

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word counts. Words must start with one space."""
        ids = self.encode(join_strings(words).decode())
        word_offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets)
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text.

        A space followed by a visible character always starts a new token, so texts are split
        there. Apart from each text's prefix, the parts are deduplicated and encoded only once.
        """
        data = np.frombuffer(join_strings(texts), np.uint8)
        offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        splits = spaces[
            _IS_VISIBLE[data[spaces + 1]] & ~np.isin(spaces + 1, offsets, kind="table")
        ]
        first_split_idx = np.searchsorted(splits, offsets)
        parts = to_binary_array(
            data, np.diff(np.insert(splits, first_split_idx, offsets))
        )
        prefix_idx = first_split_idx + np.arange(len(offsets))

        words = parts.take(
            np.delete(np.arange(len(parts)), prefix_idx[:-1])
        ).dictionary_encode()
        ids, lengths = self.encode_words(words.dictionary)
        prefix_ids = [
            self.encode(part.decode())
            for part in parts.take(prefix_idx[:-1]).to_pylist()
        ]
        codes = np.insert(
            words.indices,
            first_split_idx[:-1],
            len(lengths) + np.arange(len(prefix_ids)),
        )
        ids = np.concatenate([ids, *prefix_ids])
        lengths = np.append(lengths, [*map(len, prefix_ids)])
        ordered_ids = ids[ranges(counts_to_offsets(lengths)[codes], lengths[codes])]
        return ordered_ids, np.diff(counts_to_offsets(lengths[codes])[prefix_idx])


def count_tokens(docs: DataFrame, vocabulary: str = MODEL_VOCABULARY) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, its token count including one end-of-document token."""
    ranks = read_ranks(vocabulary)

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks)
        for batch in slice_batches(batches):
            _, counts = encoder.encode_texts(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(counts + 1)
            )

    texts = docs.drop("n_tokens").withColumn("text", text_or_empty())
    return texts.mapInArrow(
        add_counts, texts.drop("text").schema.toNullable().add("n_tokens", "long")
    )


def _has_long_run(text: str) -> bool:
    starts = range(0, len(text) - _LONG_RUN_CHARS + 1, _LONG_RUN_CHARS)
    chunks = (text[start : start + _LONG_RUN_CHARS] for start in starts)
    return any(chunk.isspace() or " " not in chunk for chunk in chunks)
