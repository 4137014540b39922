"""Substring containment join that avoids a cross join of all names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, instr, substring

from skyledger.operators.frames import union_all
from skyledger.operators.lookup import Lookup

# Maximum join key length. Longer names are joined on their prefix and then compared in full,
# which keeps the number of keys linear in the length of a name.
KEY_LENGTH = 31


def containment_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_col: str,
    right_col: str,
    either_way: bool = False,
) -> DataFrame:
    """Join each left row to the right rows whose name contains the left name as a literal substring.

    With ``either_way``, also match right names contained in the left name. Empty names never match.
    The containing side is exploded into substrings and equi-joined to the other side's names. The join
    is salted where a common suffix would create a hot key.

    Each left row also appears once with null right columns, so that aggregations over the result
    include unmatched rows. Filter on a non-null ``right_col`` to get only the matches.
    """
    left_lookup = _build_prefix_lookup(left_df, left_col)
    left_df = left_lookup.rows.drop("_piece")
    result_dfs = [
        left_df,
        _join_on_substring(right_df, right_col, left_lookup, left_col),
    ]
    if either_way:
        reverse_df = _join_on_substring(
            left_df, left_col, _build_prefix_lookup(right_df, right_col), right_col
        )
        result_dfs.append(reverse_df.filter(col(left_col) != col(right_col)))
    return union_all(result_dfs)


def _build_prefix_lookup(df: DataFrame, name_col: str) -> Lookup:
    return Lookup.of(
        df.withColumn("_piece", substring(name_col, 1, KEY_LENGTH)), "_piece"
    )


def _join_on_substring(
    df: DataFrame, name_col: str, lookup: Lookup, lookup_col: str
) -> DataFrame:
    """Join ``df`` to the lookup rows whose name is a substring of ``name_col``, on the first occurrence only."""
    substrings_df = (
        df.filter(col(name_col) != "")
        .selectExpr(
            "*",
            f"explode(sequence(1, length(`{name_col}`))) as _start",
            "xxhash64(*) as _row",
        )
        .selectExpr("*", f"substring(`{name_col}`, _start, {KEY_LENGTH}) as _tail")
        .selectExpr("*", "explode(sequence(1, length(_tail))) as _length")
        .selectExpr("* except (_tail, _length)", "left(_tail, _length) as _piece")
    )
    matches_df = lookup.join(substrings_df, "_row").filter(
        instr(name_col, col(lookup_col)) == col("_start")
    )
    return matches_df.drop("_start", "_row", "_piece")
