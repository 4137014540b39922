"""Learn a vocabulary and term weights from labelled examples, and compute term frequencies for texts.

Every word is a term, but word overlap alone mostly reflects language and topic. Each word's weight (``emphasis``) is
therefore boosted by the confidence that it is overrepresented in toxic examples. Word prefixes (stems) that are
overrepresented also become terms, so that unseen inflections still match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import lists_from_offsets, lengths_to_offsets
from skyledger.llm.block_max import SparseVectors

SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
STEM_LENGTHS = (4, 5, 6, 7)
# Prior assumption: about one term in this many is indicative of toxicity.
PRIOR_ODDS = 300
# Weight added to a term that is certainly indicative and never occurs in a non-toxic text. A word's base weight is 1.
MAX_TERM_BOOST = 10


class OovWords(NamedTuple):
    """Out-of-vocabulary words, as the row index, word id and count of each (text, word) pair."""

    rows: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    words: pa.Array


@dataclass(frozen=True)
class TermSpace:
    """A weighted vocabulary. Ids cover all example ``words`` first, then the indicative ``stems``, which end in ``*``."""

    words: pa.Array
    stems: pa.Array
    emphasis: np.ndarray

    @classmethod
    def learn(cls, texts: pa.Array, is_toxic: np.ndarray) -> TermSpace:
        rows, word_ids, counts, words = _count_words(texts)
        stem_word_ids, stems = _extract_stems(words)
        stems = stems.dictionary_encode()
        stem_rows, stem_ids, _ = _count_stems(
            rows, word_ids, counts, stem_word_ids, stems.indices.to_numpy(), len(words)
        )
        base_rate = is_toxic[rows].mean() if len(rows) else 0
        word_boosts = _compute_term_boosts(word_ids, is_toxic[rows], base_rate)
        stem_boosts = _compute_term_boosts(stem_ids, is_toxic[stem_rows], base_rate)
        selected_stem_ids = np.flatnonzero(stem_boosts >= 1)
        return cls(
            words,
            stems.dictionary.take(selected_stem_ids),
            np.append(1 + word_boosts, stem_boosts[selected_stem_ids]),
        )

    @property
    def terms(self) -> pa.Array:
        return pa.concat_arrays([self.words, self.stems])

    def count(self, texts: pa.Array) -> tuple[SparseVectors, OovWords]:
        """Return each text's term frequencies and the counts of its out-of-vocabulary words."""
        rows, word_ids, counts, words = _count_words(texts)
        term_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        stem_word_ids, stems = _extract_stems(words)
        stems = pc.index_in(stems, self.stems)
        matched_stems = stem_word_ids[
            np.asarray(stems.is_valid())
        ], stems.drop_null().to_numpy() + len(self.words)
        in_vocab = term_ids[word_ids] >= 0
        word_entries = rows[in_vocab], term_ids[word_ids[in_vocab]], counts[in_vocab]
        entries = list(
            map(
                np.append,
                word_entries,
                _count_stems(rows, word_ids, counts, *matched_stems, len(words)),
            )
        )
        row_order = np.argsort(entries[0], kind="stable")
        oov_ids = np.cumsum(term_ids < 0)[word_ids[~in_vocab]] - 1
        oov_words = OovWords(
            rows[~in_vocab], oov_ids, counts[~in_vocab], words.filter(term_ids < 0)
        )
        return (
            SparseVectors(*(values[row_order] for values in entries), len(texts)),
            oov_words,
        )


def _count_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, word id and count of each (text, lowercased word) pair, plus the word dictionary."""
    chunks_per_text = pc.ascii_split_whitespace(texts.cast(pa.string()))
    chunks = chunks_per_text.flatten().dictionary_encode()
    # The regex is slow, so run it only once per distinct chunk.
    split = pc.split_pattern_regex(pc.utf8_lower(chunks.dictionary), SEPARATOR_PATTERN)
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(
        np.bincount(pc.list_parent_indices(split).filter(is_word), minlength=len(split))
    )
    word_ids_per_chunk = lists_from_offsets(words.indices, offsets).take(chunks.indices)
    rows = (
        pc.list_parent_indices(chunks_per_text)
        .take(pc.list_parent_indices(word_ids_per_chunk))
        .to_numpy()
    )
    pairs, counts = np.unique(
        rows << 32 | word_ids_per_chunk.flatten().to_numpy(), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts, words.dictionary


def _extract_stems(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the stems of all words as parallel arrays of word ids and stems."""
    lengths = pc.utf8_length(words).to_numpy()
    word_ids_by_size = {size: np.flatnonzero(lengths >= size) for size in STEM_LENGTHS}
    stems = [
        pc.utf8_replace_slice(words.take(word_ids), size, 1 << 31, "*")
        for size, word_ids in word_ids_by_size.items()
    ]
    return np.concatenate(list(word_ids_by_size.values())), pa.concat_arrays(stems)


def _count_stems(
    rows: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
    stem_word_ids: np.ndarray,
    stem_ids: np.ndarray,
    n_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate per-text word counts into stem counts. ``stem_word_ids`` gives the word for each of ``stem_ids``."""
    stems_by_word = lists_from_offsets(
        stem_ids[np.argsort(stem_word_ids)],
        lengths_to_offsets(np.bincount(stem_word_ids, minlength=n_words)),
    )
    stems_per_entry = stems_by_word.take(word_ids)
    entry_indices = pc.list_parent_indices(stems_per_entry).to_numpy()
    pairs, inverse = np.unique(
        rows[entry_indices] << 32 | stems_per_entry.flatten().to_numpy(),
        return_inverse=True,
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(inverse, counts[entry_indices])


def _compute_term_boosts(
    term_ids: np.ndarray, is_toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each term's boost by comparing the toxic rate of the examples containing it with ``base_rate``.

    The boost is the posterior probability that the term is overrepresented in toxic examples, scaled by effect size.
    """
    doc_freqs = np.bincount(term_ids)
    if not 0 < base_rate < 1:
        return np.zeros(len(doc_freqs))
    rate = np.clip(np.bincount(term_ids, is_toxic) / doc_freqs, base_rate, 1 - 1e-12)
    log_likelihood_ratio = doc_freqs * (
        rate * np.log(rate / base_rate)
        + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
    )
    posterior = 1 / (1 + np.exp(math.log(PRIOR_ODDS) - log_likelihood_ratio))
    return MAX_TERM_BOOST * posterior * ((rate - base_rate) / (1 - base_rate)) ** 2
