"""Test that deduplication gives the same result with or without broadcast and avoids shuffling unique rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.llm.corpus import deduplicate_by_key
from tests.llm.corpora import by_id, documents, collect_by_id, with_edge_case_rows
from tests.support import shuffled_joins


@pytest.mark.parametrize("broadcast_limit", [1 << 20, -1])
def test_keeps_max_text_per_id_and_preserves_schema(spark, broadcast_limit):
    rows = with_edge_case_rows(["one", "two"])
    df = documents(spark, rows)
    with shuffled_joins(spark, broadcast_limit):
        deduplicated_df = deduplicate_by_key(df)
        actual = collect_by_id(deduplicated_df)
    assert deduplicated_df.dtypes == df.dtypes
    assert {doc_id: row.text or "" for doc_id, row in actual.items()} == by_id(rows)


def test_duplicate_id_does_not_shuffle_other_rows(spark):
    df = spark.range(40, numPartitions=4).selectExpr(
        "greatest(id, 1) as doc_id", "string(id) as text"
    )
    actual = collect_by_id(
        deduplicate_by_key(df).withColumn("task", spark_partition_id())
    )
    assert actual.pop(1).text == "1"
    assert {doc_id: row.task for doc_id, row in actual.items()} == {
        doc_id: doc_id // 10 for doc_id in range(2, 40)
    }
