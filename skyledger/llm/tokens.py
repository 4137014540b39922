"""Encode texts with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.batches import (
    build_byte_mask,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    strings_from_buffer,
)

# A task clears its word cache once it exceeds this many entries (about 40 MB).
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 256
# Bytes of text to encode per call. Each call scans the whole word cache once.
ENCODE_BATCH_BYTES = 2 << 20

LETTERS = build_byte_mask(string.ascii_letters.encode())
PUNCTUATION = build_byte_mask(b".,")
PRINTABLE = build_byte_mask(bytes(range(0x21, 0x7F)))
# UTF-8 lead bytes of whitespace characters, plus the ASCII control characters.
WHITESPACE_LEAD_BYTES = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
# A plain word is a space followed by lowercase Latin letters, which covers most cache misses.
PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN_WORD_PATTERN = f"^ [{PLAIN_LETTERS}]+$"
# Covers every kind of word boundary at which texts are split.
PROBE_TEXT = "One of the words, in a line.\nThe  next\nline: it's 12.5 été...\n\n  of.the,end \n x"


def broadcast_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> Broadcast[str]:
    """Broadcast a tokenizer file (a few megabytes) to the executors. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, appending ``end_id`` to each text.

    Most tokenizers never merge across word boundaries. If ``PROBE_TEXT`` confirms that for this one, texts are split
    into words and looked up in a cache; otherwise they are encoded whole. With ``specials_as_text``, special tokens
    that appear literally in a text are encoded as plain text.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, specials_as_text: bool = False
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._end_id, self._plain = end_id, _PlainWordEncoder.of(self._tokenizer)
        self._forget()
        self._by_word = True
        expected = [
            *self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids,
            end_id,
        ]
        self._by_word = self.encode(pa.array([PROBE_TEXT]))[0].tolist() == expected

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        if len(self._words) > WORD_CACHE_SIZE or not self._by_word:
            self._forget()
        data, offsets = to_byte_buffer(texts)
        is_boundary = (
            _find_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_buffer(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary)[words.indices.to_numpy()]
        lengths = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, offsets)
        ]
        ids = self._ids[concat_ranges(self._offsets[cache_indices], lengths)]
        return np.insert(
            ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        positions = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), PLAIN_WORD_PATTERN)
        ) & bool(self._plain)

        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for use_fast_path in (True, False):
            new_words = words.take(misses[is_plain == use_fast_path])
            cache_indices[misses[is_plain == use_fast_path]] = len(
                self._words
            ) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            for chunk in (
                new_words[start : start + WORDS_PER_CALL]
                for start in range(0, len(new_words), WORDS_PER_CALL)
            ):
                encoded = (
                    self._plain.encode(chunk)
                    if use_fast_path
                    else _encode_texts(self._tokenizer, chunk.to_pylist())
                )
                ids.append(encoded[0])
                lengths.append(encoded[1])
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return cache_indices


class _PlainWordEncoder:
    """Batch-encodes words matching ``PLAIN_WORD_PATTERN`` with the tokenizer's model, skipping its costly normaliser."""

    def __init__(self, tokenizer: Tokenizer, suffix: str):
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> _PlainWordEncoder | None:
        """Return an encoder, or None if the model has no end-of-word suffix or the ids differ on ``PLAIN_LETTERS``."""
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        probe = f" {PLAIN_LETTERS} a"
        encoder = cls(tokenizer, suffix) if suffix else None
        expected = tokenizer.encode(probe, add_special_tokens=False).ids
        return (
            encoder
            if encoder and encoder._tokenizer.encode(probe).ids == expected
            else None
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = _encode_texts(
            self._tokenizer, [to_byte_buffer(words)[0].tobytes().decode()]
        )
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
        map(len, encoded), np.int64
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark boundaries before a word's leading space, before ``.`` or ``,`` after a letter, and around a single newline."""
    prev_bytes = data[:-2]
    curr_bytes = data[1:-1]
    next_bytes = data[2:]
    word_follows = ~WHITESPACE_LEAD_BYTES[next_bytes]
    is_single_newline = (curr_bytes == ord("\n")) & PRINTABLE[prev_bytes] & word_follows
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        ((curr_bytes == ord(" ")) & word_follows)
        | (PUNCTUATION[curr_bytes] & LETTERS[prev_bytes])
        | is_single_newline
    )
    is_boundary[2:-1] |= is_single_newline
    return is_boundary
