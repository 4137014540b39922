"""Identify the language of each document with a byte-level convolutional network, trained on labelled texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from skyledger.llm.batches import (
    Batches,
    build_byte_mask,
    to_byte_buffer,
    lists_from_offsets,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches_by_bytes,
)
from skyledger.llm.byte_network import ByteNetwork, NetworkConfig
from skyledger.llm.corpus import select_texts
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_as_table
from skyledger.sources.filesystem import literal

# The ISO 639 code for an undetermined language.
UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 128
# Pads windows that extend past the end of the text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
LETTER_PATTERN = r"\p{L}"
LETTER_BYTES = build_byte_mask(
    string.ascii_letters.encode() + bytes(range(0x80, PADDING_BYTE))
)
# Maximum size of a training example. Each training step samples new windows from the examples.
EXCERPT_BYTES = 1024
WINDOWS_PER_STEP = 128
# Fraction of training windows that are truncated, so that scores are calibrated for one- or two-word texts.
SHORT_WINDOW_FRACTION = 0.5
INFERENCE_BATCH_SIZE = 2048

_MODEL_SCHEMA = "languages array<string>, weights array<struct<shape array<int>, values array<float>>>"
_PASSAGE_SCHEMA = (
    "doc_id long, first_line long, lang_pred string, score double, text string"
)


@dataclass(frozen=True)
class LanguageModel:
    """A network and its class labels, ``languages``. A model trained on no examples has no labels and no network."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the model that ``save`` wrote to ``path``. Its predictions are identical to the original's."""
        (row,) = spark.read.schema(_MODEL_SCHEMA).parquet(literal(path)).take(2)
        if not row.languages:
            return cls((), None)
        arrays = (
            np.array(values, np.float32).reshape(shape) for shape, values in row.weights
        )
        embedding, *filter_banks, bias, output, output_bias = arrays
        return cls(
            tuple(row.languages),
            ByteNetwork(embedding, tuple(filter_banks), bias, output, output_bias),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder as a single Parquet row, for later use on unlabelled corpora."""
        arrays = self.network.weights if self.network else []
        row = (
            list(self.languages),
            [(list(array.shape), array.ravel().tolist()) for array in arrays],
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).repartition(1).write.parquet(path)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by letter byte count."""
        data, offsets = to_byte_buffer(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        # Use the minimum overlap that lets every convolution filter cover every position.
        overlap = max(map(len, self.network.banks)) - 1
        stride = WINDOW_BYTES - overlap
        window_counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + stride * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        extract_windows = _WindowExtractor(data)
        for i in range(0, len(text_indices), INFERENCE_BATCH_SIZE):
            batch_indices = text_indices[i : i + INFERENCE_BATCH_SIZE]
            batch_starts = starts[i : i + INFERENCE_BATCH_SIZE]
            windows = extract_windows(
                batch_starts, offsets[batch_indices + 1] - batch_starts
            )
            letter_counts = np.count_nonzero(LETTER_BYTES.take(windows), axis=1)
            np.add.at(
                totals,
                batch_indices,
                self.network.probabilities(windows) * letter_counts[:, None],
            )
        return totals / np.maximum(
            totals.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 16_000,
    shape: NetworkConfig = NetworkConfig(),
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``labelled``; other columns are ignored.

    Only excerpts of at most ``max_examples`` texts are collected to the driver. Sampling is hash-based and roughly
    balanced across languages, so it is independent of row order and partitioning. Duplicate texts with the same
    label count as one example. Rows with a null language or no letters are skipped.
    """
    examples = (
        _sample_training_examples(labelled, max_examples)
        .toArrow()
        .sort_by([("lang", "ascending"), ("key", "ascending")])
    )
    labels = examples["lang"].combine_chunks().dictionary_encode()
    languages = tuple(labels.dictionary.to_pylist())
    if not languages:
        return LanguageModel(languages, None)
    data, offsets = to_byte_buffer(examples["excerpt"].combine_chunks())
    extract_windows = _WindowExtractor(data)
    class_offsets = lengths_to_offsets(np.bincount(labels.indices))

    def sample_batch(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        classes = rng.integers(len(languages), size=WINDOWS_PER_STEP)
        indices = rng.integers(class_offsets[classes], class_offsets[classes + 1])
        is_short = rng.random(WINDOWS_PER_STEP) < SHORT_WINDOW_FRACTION
        target_lengths = np.where(
            is_short,
            np.ceil(WINDOW_BYTES ** rng.uniform(0.25, 1, WINDOWS_PER_STEP)),
            WINDOW_BYTES,
        )
        lengths = np.minimum(
            target_lengths.astype(np.int64), offsets[indices + 1] - offsets[indices]
        )
        return (
            extract_windows(
                rng.integers(offsets[indices], offsets[indices + 1] - lengths + 1),
                lengths,
            ),
            classes,
        )

    return LanguageModel(
        languages, ByteNetwork.trained(shape, len(languages), sample_batch)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's most likely language as ``lang_pred`` and its probability as ``score``.

    A prediction depends only on the document's text and uses all of it, regardless of length. For mixed-language
    text, the language with the most letters is predicted, and the score approximates its fraction of the letters.
    Ties go to the language that sorts first. The result is ``und`` with score 0 for null, empty or letterless texts,
    and for all texts if the model has no languages. Documents are deduplicated with ``deduplicate_by_key``; other
    columns are ignored; empty input returns no rows.
    """
    documents = select_texts(documents)
    if not model.languages:
        return documents.select(
            "doc_id",
            lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            lit(0.0).alias("score"),
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(model)
    )
    flagged = documents.withColumn("has_letter", _has_letter())
    return map_batches(
        flagged,
        _classify_batches,
        "doc_id long, lang_pred string, score double",
        pickled=broadcast_model,
    )


def split_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_bytes: int = 40,
    min_score: float = 0.9,
) -> DataFrame:
    """Split texts at line boundaries where the language changes, so mixed documents can be filtered by passage.

    Each row is a passage with its zero-based ``first_line``, ``lang_pred`` and ``text``. Joining the passages with
    newlines reproduces the original text. A line is classified confidently if it has at least ``min_bytes`` bytes and
    scores at least ``min_score``. Other lines, such as headings or rows of numbers, are attached to the previous
    confident line, or to the next if there is none. A text with no confident lines becomes a single passage with the
    most likely language across its lines. ``score`` is the language's mean probability over the passage's lines that
    contain a letter, weighted by byte length.

    Edge-case rows, ties and models with no languages are handled as in ``identify_languages``.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(model)
    )
    return map_batches(
        select_texts(documents),
        _split_passages,
        _PASSAGE_SCHEMA,
        pickled=broadcast_model,
        min_bytes=min_bytes,
        min_score=min_score,
    )


def _has_letter() -> Column:
    return col("text").rlike(LETTER_PATTERN)


def _sample_training_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample the excerpts with the lowest ``turn``, a text's approximate rank by hash within its language."""
    df = labelled.select(col("lang").cast("string"), col("text").cast("string"))
    df = df.filter(col("lang").isNotNull() & _has_letter()).withColumn(
        "key", xxhash64("text")
    )
    with_counts = Lookup.of(
        df.groupBy("lang").agg(approx_count_distinct("key").alias("count")), "lang"
    ).join(df, "key")
    approx_rank = floor((col("key") / 2.0**64 + 0.5) * col("count"))
    offset = pmod(
        "key", greatest(octet_length("text") - EXCERPT_BYTES, lit(0)) + 1
    ).cast("int")
    excerpt = substring(col("text").cast("binary"), offset + 1, EXCERPT_BYTES)
    eligible = with_counts.filter(approx_rank < max_examples)
    candidates = checkpoint_as_table(
        eligible.select(
            "lang", "key", approx_rank.alias("turn"), excerpt.alias("excerpt")
        ).distinct()
    )
    sampled_keys = (
        candidates.select("turn", "key", "lang")
        .orderBy("turn", "key", "lang")
        .limit(max_examples)
    )
    return candidates.join(broadcast(sampled_keys), ["lang", "key"], "left_semi")


class _WindowExtractor:
    """Extracts fixed-size windows from a byte buffer, padding short ones with ``PADDING_BYTE``."""

    def __init__(self, data: np.ndarray):
        padded = np.append(data, np.full(WINDOW_BYTES, PADDING_BYTE, np.uint8))
        self._windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)

    def __call__(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.where(
            np.arange(WINDOW_BYTES) < lengths[:, None],
            self._windows[starts],
            np.uint8(PADDING_BYTE),
        )


def _classify_batches(batches: Batches, pickled: Broadcast[bytes]) -> Batches:
    model: LanguageModel = cloudpickle.loads(pickled.value)
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    for batch in filter(len, batches):
        probabilities = model.probabilities(batch["text"]).round(9)
        has_letter = np.asarray(batch["has_letter"])
        predictions = np.where(
            has_letter, probabilities.argmax(axis=1), len(model.languages)
        )
        scores = probabilities.max(axis=1) * has_letter
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": scores,
            }
        )


def _split_passages(
    batches: Batches, pickled: Broadcast[bytes], min_bytes: int, min_score: float
) -> Batches:
    model: LanguageModel = cloudpickle.loads(pickled.value)
    # The undetermined language is at index 0 with probability 0, so argmax selects it only if all others are also 0.
    labels = pa.array([UNDETERMINED_LANGUAGE, *model.languages])
    for batch in slice_batches_by_bytes(batches):
        lines_by_doc = pc.split_pattern(batch["text"].cast(pa.string()), "\n")
        lines = lines_by_doc.flatten()
        doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
        weights = pc.binary_length(lines).to_numpy() * np.asarray(
            pc.match_substring_regex(lines, LETTER_PATTERN)
        )
        probabilities = np.zeros((len(lines), len(labels)))
        if model.languages:
            probabilities[weights > 0, 1:] = model.probabilities(
                lines.filter(weights > 0)
            )

        confident_lines = np.flatnonzero(
            (weights >= max(min_bytes, 1)) & (probabilities.max(axis=1) >= min_score)
        )
        line_predictions = probabilities[confident_lines].argmax(axis=1)
        change_points = confident_lines[1:][
            (np.diff(doc_indices[confident_lines]) == 0)
            & (np.diff(line_predictions) != 0)
        ]
        first_lines = np.searchsorted(doc_indices, np.arange(len(batch)))
        starts = np.union1d(first_lines, change_points)

        totals = np.add.reduceat(probabilities * weights[:, None], starts)
        predictions = totals.argmax(axis=1)
        predictions[np.searchsorted(starts, confident_lines, "right") - 1] = (
            line_predictions
        )
        scores = totals[np.arange(len(starts)), predictions] / np.maximum(
            totals.sum(axis=1), np.finfo(float).tiny
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[starts]),
                "first_line": starts - first_lines[doc_indices[starts]],
                "lang_pred": labels.take(predictions),
                "score": scores.round(9),
                "text": pc.binary_join(
                    lists_from_offsets(lines, np.append(starts, len(lines))), "\n"
                ),
            }
        )
