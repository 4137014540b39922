"""Report queries that run each corpus operator with its production settings on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    sort_array,
)

from skyledger.llm.conversation_trie import build_trie, with_node_digests
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.divergence import audit_sources
from skyledger.llm.language import identify_languages, train_language_model
from skyledger.llm.license_templates import FAMILY_NAMES
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.packing import tokenize_into_chunks, pack_chunks
from skyledger.llm.quality import assess_quality
from skyledger.llm.sharding import SlotMapStore, assign_shards
from skyledger.llm.simhash import find_near_duplicate_groups
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.token_files import TokenFormat, count_tokens, write_token_files
from skyledger.llm.tokens import broadcast_tokenizer
from skyledger.llm.toxicity import score_toxicity
from skyledger.llm.warc import read_archives, resolve_revisits, write_archives
from skyledger.session import new_scratch_path
from skyledger.sources.filesystem import literal

TOKENIZER_FILE = "word_bpe_49k.json"
# Documents end with <|endoftext|> in flat files (no input text encodes to it) and with token ID 1 in packed sequences.
FLAT_FILE_FORMAT = TokenFormat(separator=49407, width=2)
SEQUENCE_END_ID = 1
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 40
# Holdout folds as (fold, num_folds). A document's label is held out if crc32(doc_id) % num_folds == fold.
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (2, 4)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels``, ``pages`` or ``conversations`` table from Parquet."""
    return spark.read.parquet(literal(f"{folder}/{name}.parquet"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which benchmark items they match."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and report the record for each page."""
    output_path = new_scratch_path(spark, "warc")
    archives = read_archives(
        write_archives(read_table(spark, folder, "pages"), output_path),
        keep_payloads=False,
    )
    archives.gaps.write.parquet(f"{output_path}/gaps")
    if not archives.gaps.isEmpty():
        raise OSError(
            f"some pages did not survive in the new archives; see {output_path}/gaps"
        )
    records = resolve_revisits(archives.records)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exported_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the documents to flat token files and count each document's tokens as a trainer would read them."""
    documents = read_table(spark, folder, "documents")
    tokenizer = broadcast_tokenizer(spark, TOKENIZER_FILE)
    files = write_token_files(
        documents, new_scratch_path(spark, "tokens"), tokenizer, FLAT_FILE_FORMAT
    )
    written_docs = files.select(
        "path", posexplode("doc_ids").alias("ordinal", "doc_id")
    )
    token_counts = count_tokens(files, FLAT_FILE_FORMAT).join(
        written_docs, ["path", "ordinal"], "full"
    )
    return token_counts.select("doc_id", "n_tokens", "terminated")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the positions of license names in each document and the licenses that its notices match."""
    scan_results = scan_licenses(read_table(spark, folder, "documents"))
    family_labels = [template.label for template in FAMILY_NAMES]
    name_matches = F.filter(
        "matches", lambda match: match["verbatim"] & match["label"].isin(family_labels)
    )
    return scan_results.withColumn("named", name_matches).select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.start").alias("first_word"),
        array_max("named.start").alias("last_word"),
        array_join(sort_array(array_distinct("named.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_in_fold(*TOXICITY_FOLD))
    return score_toxicity(read_table(spark, folder, "documents"), train_labels).select(
        "doc_id",
        _in_fold(*TOXICITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", ",").alias("telling_terms"),
        get("evidence.doc_id", 0).alias("nearest_example"),
        get("evidence.similarity", 0).alias("nearest_similarity"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document chunk in the training sequences."""
    return build_sequence_layout(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, its amount of per-source boilerplate, and whether it is kept."""
    assessments = assess_quality(read_table(spark, folder, "documents"))
    return assessments.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("removed_lines")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many bytes of each document are in long duplicate substrings, and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and position within it (``slot``), using a new slot map balanced by byte size."""
    slot_map_store = SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    return assign_shards(
        read_table(spark, folder, "documents"), slot_map_store, NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        col("checksum").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's vocabulary divergence from other sources in its language, and its most distinctive terms."""
    return audit_sources(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(*LANGUAGE_FOLD)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every conversation prefix and the number of tokens saved by sharing it."""
    return with_node_digests(build_trie(read_table(spark, folder, "conversations")))


def build_sequence_layout(documents: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents. Each chunk has the CRC-32 of its ``ids``, plus the ``ids`` if ``keep_ids`` is set."""
    tokenizer = broadcast_tokenizer(documents.sparkSession, TOKENIZER_FILE)
    chunks = tokenize_into_chunks(
        documents, tokenizer, SEQUENCE_END_ID, SEQUENCE_TOKENS
    ).withColumn("ids_crc32", crc32("ids"))
    return pack_chunks(chunks if keep_ids else chunks.drop("ids"), SEQUENCE_TOKENS)


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold
