"""Score document toxicity by a weighted k-nearest-neighbour vote of labelled examples, which are returned as evidence.

Each text is a TF-IDF vector over all its words and the stems that ``TermSpace`` adds, with the weights
``(1 + ln count) * idf * emphasis``. The search is exact and uses cosine similarity. Out-of-vocabulary (OOV) words only
increase the vector norm, which changes the similarities but not the ranking, so a join applies them after the search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    exp,
    inline,
    lit,
    log,
    sort_array,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from skyledger.llm.batches import (
    Batches,
    lists_from_offsets,
    map_batches,
    lengths_to_offsets,
    slice_batches_by_bytes,
)
from skyledger.llm.block_max import BlockMaxIndex, SparseVectors
from skyledger.llm.corpus import select_texts
from skyledger.llm.perfect_hash import key_hashes
from skyledger.llm.term_space import MAX_TERM_BOOST, TermSpace
from skyledger.operators.frames import union_all
from skyledger.operators.lookup import salted_join
from skyledger.session import checkpoint_as_table

# A neighbour at cosine distance d has weight (1 - d) ** KERNEL_POWER.
KERNEL_POWER = 2
# Smoothing: add k non-toxic pseudo-neighbours with this similarity, so weak matches alone cannot decide the vote.
BACKGROUND_SIMILARITY = 0.35
# Larger slices mean fewer repeated word lookups.
SEARCH_BATCH_BYTES = 2 << 20

_SEARCH_RESULT_SCHEMA = (
    "doc_id long, length double, terms array<string>,"
    " evidence array<struct<doc_id: long, similarity: double, toxic: int>>"
)


@dataclass(frozen=True)
class _LabelledExamples:
    """The labelled examples, sorted by text hash. ``importance`` holds ``idf * emphasis`` for each term."""

    space: TermSpace
    importance: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 7,
    max_examples: int = 2048,
    max_example_bytes: int = 12 << 20,
) -> DataFrame:
    """Return each document's toxicity probability (``score``), indicative ``terms`` and neighbours (``evidence``).

    The examples are the documents with ``labels`` ``(doc_id, toxic)``, deduplicated by text. They are sampled by text
    hash, up to ``max_examples`` and a total of ``max_example_bytes``, with half of each budget per label. This bounds
    the size of the broadcast index. Scores are calibrated on the examples' leave-one-out votes, reweighted to the class
    distribution of all labelled texts. Document frequencies are computed over all documents, for every word.

    A score depends on the full text, however long, and on no other document attribute. Ties between examples go to
    the lower XXH64 of the text. Null and empty texts, and texts that share no term with any example, have no
    neighbours and get the score of a fully non-toxic vote. Null labels and labels with no matching document are
    ignored; if a document has several labels, the highest is used. Without examples every score is 0.5. Documents are
    deduplicated with ``deduplicate_by_key``; other columns are ignored; empty input returns no rows.
    """
    documents, broadcast = (
        select_texts(documents),
        documents.sparkSession.sparkContext.broadcast,
    )
    sample = _sample_examples(
        documents, labels, max_examples // 2, max_example_bytes // 2
    )
    sample_texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    space = TermSpace.learn(sample_texts, toxic)
    schema = "doc_id long, keys array<long>, counts array<long>"
    term_stats = checkpoint_as_table(
        map_batches(
            documents,
            _collect_term_stats,
            schema,
            pickled=broadcast(cloudpickle.dumps(space)),
        )
    )
    corpus_size = term_stats.filter("doc_id is not null").count()

    term_weights = space.emphasis * (
        1 + np.log((1 + corpus_size) / (1 + _document_frequencies(term_stats)))
    )
    vectors = _apply_tfidf_weights(
        space.count(sample_texts)[0], term_weights
    ).normalised()
    index = BlockMaxIndex(vectors, len(term_weights))
    votes = _leave_one_out_votes(index, vectors, toxic, neighbours)
    slope, intercept = fit_logistic(votes, toxic, sample["weight"].to_numpy())

    examples = broadcast(
        cloudpickle.dumps(
            _LabelledExamples(
                space, term_weights, index, sample["doc_id"].to_numpy(), toxic
            )
        )
    )
    matches = map_batches(
        documents,
        _search_neighbours,
        _SEARCH_RESULT_SCHEMA,
        pickled=examples,
        neighbours=neighbours,
    )
    matches = _rescale_for_oov_words(matches, term_stats, corpus_size)
    score = F.round(1 / (1 + exp(-slope * _weighted_vote(neighbours) - intercept)), 9)
    return matches.select(
        "doc_id", score.alias("score"), sort_array("terms").alias("terms"), "evidence"
    )


def fit_logistic(
    votes: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit weighted Platt scaling of ``votes`` to ``toxic``; return slope and intercept. Soft targets keep them finite."""
    positives = sample_weights[toxic == 1].sum()
    negatives = sample_weights[toxic == 0].sum()
    targets = np.where(
        toxic == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.stack([votes, np.ones_like(votes)])
    coefs = np.zeros(2)
    # A small L2 penalty on the slope keeps the Hessian non-singular when all votes are equal.
    penalty = np.diag([1e-3, 1e-9])
    for _ in range(100):
        fitted = 1 / (1 + np.exp(-coefs @ features))
        gradient = features @ (sample_weights * (fitted - targets)) + penalty @ coefs
        step = np.linalg.solve(
            features * (sample_weights * fitted * (1 - fitted)) @ features.T + penalty,
            gradient,
        )
        coefs -= step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_count: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_count`` texts and ``max_bytes`` per label. ``weight`` restores the true class distribution."""
    doc_labels = labels.select(
        col("doc_id").cast("long"),
        (col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    fingerprints = documents.selectExpr(
        "doc_id", "xxhash64(text) as hash", "octet_length(text) as size"
    )
    labelled = fingerprints.join(doc_labels, "doc_id")
    majority_label = (avg("toxic") >= 0.5).cast("int").alias("toxic")
    deduplicated = checkpoint_as_table(
        labelled.groupBy("hash", "size").agg(
            F.min("doc_id").alias("doc_id"), majority_label
        )
    )

    eligible = deduplicated.filter(col("size") <= max_bytes)
    candidates = union_all(
        eligible.filter(col("toxic") == label).orderBy("hash").limit(max_count)
        for label in (0, 1)
    )
    candidates = candidates.withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("toxic").orderBy("hash"))
    )
    sample = (
        documents.join(
            F.broadcast(candidates.filter(col("so_far") <= max_bytes)), "doc_id"
        )
        .toArrow()
        .sort_by("hash")
    )

    toxic = sample["toxic"].to_numpy()
    class_counts = dict(deduplicated.groupBy("toxic").count().collect())
    class_priors = np.array(
        [class_counts[label] / sum(class_counts.values()) for label in toxic.tolist()]
    )
    return sample.append_column(
        "weight", pa.array(class_priors * len(toxic) / np.bincount(toxic)[toxic])
    )


def _document_frequencies(term_stats: DataFrame) -> np.ndarray:
    """Return document frequencies by term id. Every term comes from an example, so no id is missing."""
    partial_counts = term_stats.filter("doc_id is null").select(
        inline(arrays_zip("keys", "counts"))
    )
    return (
        partial_counts.groupBy("keys")
        .agg(F.sum("counts").alias("total"))
        .toArrow()
        .sort_by("keys")["total"]
        .to_numpy()
    )


def _apply_tfidf_weights(
    term_counts: SparseVectors, term_weights: np.ndarray
) -> SparseVectors:
    return term_counts._replace(
        weights=(1 + np.log(term_counts.weights)) * term_weights[term_counts.terms]
    )


def _leave_one_out_votes(
    index: BlockMaxIndex, vectors: SparseVectors, toxic: np.ndarray, neighbours: int
) -> np.ndarray:
    """Compute the ``_weighted_vote`` of each example, excluding the example from its own neighbours."""
    matches = index.nearest(vectors, neighbours + 1)
    queries, entries, similarities = (
        values[matches.queries != matches.entries] for values in matches
    )
    weights = similarities**KERNEL_POWER * (
        np.arange(len(queries)) - np.searchsorted(queries, queries) < neighbours
    )
    toxic_weight, total_weight = (
        np.bincount(queries, values, len(toxic))
        for values in (weights * toxic[entries], weights)
    )
    return toxic_weight / (
        total_weight + neighbours * BACKGROUND_SIMILARITY**KERNEL_POWER
    )


def _weighted_vote(neighbours: int) -> Column:
    """Return the similarity-weighted fraction of toxic examples in ``evidence``."""

    def sum_weights(evidence: Column | str) -> Column:
        return aggregate(
            evidence,
            lit(0.0),
            lambda acc, neighbour: acc + neighbour["similarity"] ** KERNEL_POWER,
        )

    toxic_weight = sum_weights(
        F.filter("evidence", lambda neighbour: neighbour["toxic"] == 1)
    )
    return toxic_weight / (
        sum_weights("evidence") + neighbours * BACKGROUND_SIMILARITY**KERNEL_POWER
    )


def _rescale_for_oov_words(
    matches: DataFrame, term_stats: DataFrame, corpus_size: int
) -> DataFrame:
    """Rescale each document's similarities from its in-vocabulary norm (``length``) to the norm including OOV words."""
    oov_counts = term_stats.filter("doc_id is not null").select(
        "doc_id", inline(arrays_zip("keys", "counts"))
    )
    doc_freqs = (
        oov_counts.groupBy("keys")
        .agg(count("*").alias("documents"))
        .filter("documents > 1")
    )
    idf = 1 + log((1 + corpus_size) / (1 + coalesce("documents", lit(1))))
    # The set of OOV words grows with the corpus, so it is never broadcast.
    with_doc_freqs = salted_join(
        oov_counts, checkpoint_as_table(doc_freqs), ["keys"], "doc_id", "left"
    )
    oov_squared_norms = with_doc_freqs.groupBy("doc_id").agg(
        F.sum(((1 + log("counts")) * idf) ** 2).alias("squares")
    )
    scale = try_divide("length", sqrt(col("length") ** 2 + zeroifnull("squares")))
    scaled_evidence = transform(
        "evidence",
        lambda x: x.withField("similarity", F.round(x["similarity"] * scale, 9)),
    )
    return matches.join(oov_squared_norms, "doc_id", "left").withColumn(
        "evidence", scaled_evidence
    )


def _collect_term_stats(batches: Batches, pickled: Broadcast[bytes]) -> Batches:
    """Yield each document's OOV word hashes and counts, then a null-id row with the partition's document frequencies."""
    space: TermSpace = cloudpickle.loads(pickled.value)
    doc_freqs = np.zeros(len(space.emphasis), np.int64)
    for batch in slice_batches_by_bytes(batches, limit=SEARCH_BATCH_BYTES):
        term_counts, oov_words = space.count(batch["text"])
        doc_freqs += np.bincount(term_counts.terms, minlength=len(doc_freqs))
        hashes = key_hashes(oov_words.words).view(np.int64)[oov_words.numbers]
        list_columns = (
            _group_by_row(values, oov_words.rows, len(batch))
            for values in (hashes, oov_words.counts)
        )
        yield pa.record_batch(
            [batch["doc_id"], *list_columns], ["doc_id", "keys", "counts"]
        )
    term_ids = np.flatnonzero(doc_freqs)
    list_columns = (
        lists_from_offsets(values, np.array([0, len(term_ids)]))
        for values in (term_ids, doc_freqs[term_ids])
    )
    yield pa.record_batch(
        [pa.nulls(1, pa.int64()), *list_columns], ["doc_id", "keys", "counts"]
    )


def _search_neighbours(
    batches: Batches, pickled: Broadcast[bytes], neighbours: int
) -> Batches:
    examples: _LabelledExamples = cloudpickle.loads(pickled.value)
    terms = examples.space.terms
    is_indicative = examples.space.emphasis > MAX_TERM_BOOST / 2
    for batch in slice_batches_by_bytes(batches, limit=SEARCH_BATCH_BYTES):
        vectors = _apply_tfidf_weights(
            examples.space.count(batch["text"])[0], examples.importance
        )
        queries, entries, similarities = examples.index.nearest(
            vectors.normalised(), neighbours
        )
        evidence = {
            "doc_id": examples.doc_ids[entries],
            "similarity": similarities,
            "toxic": examples.toxic[entries],
        }
        indicative_mask = is_indicative[vectors.terms]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": vectors.lengths(),
                "terms": _group_by_row(
                    terms.take(vectors.terms[indicative_mask]),
                    vectors.rows[indicative_mask],
                    len(batch),
                ),
                "evidence": _group_by_row(
                    pa.record_batch(evidence).to_struct_array(), queries, len(batch)
                ),
            }
        )


def _group_by_row(
    values: np.ndarray | pa.Array, rows: np.ndarray, n_rows: int
) -> pa.Array:
    return lists_from_offsets(
        values, lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    )
