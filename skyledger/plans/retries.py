"""Identify requests that have failed on every attempt so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from skyledger.feeds.archive import with_observations
from skyledger.feeds.places import with_candidates
from skyledger.feeds.records import transport_failure_reason
from skyledger.operators.frames import union_all


def find_failed_requests(
    pages: DataFrame, archive_files: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return the page, archive month and station requests for which every attempt has failed.

    The fetcher uses ``attempts``, ``last_attempt`` and ``last_reason`` to decide when to back off or
    stop retrying. Polls are excluded because a missed point-in-time observation cannot be refetched.
    """
    month = col("month_start")
    responses = union_all(
        [
            _select_attempts(
                pages.withColumn("failure", transport_failure_reason()),
                col("kind"),
                "area_name",
                "page_id",
                month,
            ),
            _select_attempts(
                with_observations(archive_files),
                lit("archive"),
                "city",
                "file_id",
                month,
            ),
            _select_attempts(
                with_candidates(searches), lit("place"), "keywords", "reply_id"
            ),
        ]
    )
    request_stats = responses.groupBy("kind", "subject", "month_start").agg(
        count("*").alias("attempts"),
        count("failure").alias("failures"),
        F.max("fetched_at").alias("last_attempt"),
        max_by("failure", struct("fetched_at", "id")).alias("last_reason"),
    )
    return request_stats.filter(col("failures") == col("attempts")).drop("failures")


def _select_attempts(
    responses: DataFrame,
    kind: Column,
    subject_column: str,
    id_column: str,
    *extra_columns: Column,
) -> DataFrame:
    key_columns = (
        kind.alias("kind"),
        col(subject_column).alias("subject"),
        col(id_column).alias("id"),
    )
    return responses.select(*key_columns, "fetched_at", "failure", *extra_columns)
