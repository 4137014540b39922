"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = "row edit words count start end spans covered score hash host key mask size _salt _shares".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate lines of random words, some non-ASCII. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids from 1, then add nulls, blanks, a very long text, duplicate rows and an id with conflicting texts."""
    duplicate_row = (-4, generate_text(-4004, 70))
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n\t"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(9001, 60)),
        (-5, "a"),
        (-5, "b"),
        (-5, None),
    ]
    return [
        *enumerate(texts, 1),
        *edge_cases,
        (-6, "ÉÀ \x00 𝒳😀 İ"),
        (1 << 62, generate_text(9002, 60_000)),
    ]


def by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Deduplicate rows by id, keeping the lexicographically greatest text and dropping null ids."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def documents(
    spark: SparkSession, rows: list[tuple], sources: dict[int, str | None] | None = None
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with the standard columns plus ``CONFLICTING_COLUMN_NAMES``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(
            [(sources or {}).get(doc_id) for doc_id, _ in rows], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def split_on_whitespace(text: str, lower: bool = False) -> list[str]:
    return re.findall(
        "[^ \t-\r]+", text.translate(_ASCII_LOWERCASE_MAP) if lower else text
    )


def find_consecutive_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open ``(start, end)`` ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends, strict=True))
