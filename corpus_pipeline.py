"""Turn the table ``documents`` into packed training sequences: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last preserve the
schema of ``docs``. Each stage drops rows with a null ``doc_id``, deduplicates on ``doc_id``, treats null text as
empty and processes texts in full. Empty input produces empty output.

Usage: ``python corpus_pipeline.py --data <input directory> --output <new directory>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.packing import assemble_sequences
from skyledger.llm.quality import QualityRules, filter_quality
from skyledger.llm.queries import read_table, build_sequence_layout
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.suffix_dedup import remove_repeated_text
from skyledger.session import build_session, new_scratch_path
from skyledger.sources.filesystem import literal


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or mostly boilerplate."""
    return filter_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster, linking SimHash fingerprints within a Hamming distance of 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents that become too short."""
    return remove_repeated_text(docs, min_words=QualityRules.min_words, min_length=200)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with token ids, into training sequences."""
    return build_sequence_layout(docs, keep_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_strings),
    ("benchmark_decontamination", decontamination),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order and return the packed chunks with their token ids.

    Each stage's result is written as Parquet to ``<output>/<stage>`` and read by the next stage, so the token ids
    encode the cleaned texts in ``benchmark_decontamination``. ``output`` defaults to a new shared scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(literal(f"{output}/{name}"))
    return docs


def export(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline into ``output`` and write one row per training sequence to ``<output>/sequences``."""
    assemble_sequences(run(spark, sf_dir, output)).write.parquet(f"{output}/sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the tables documents and benchmark; only read",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for each stage's result and the sequences",
    )
    arguments = parser.parse_args()
    export(build_session(), arguments.data, arguments.output)
