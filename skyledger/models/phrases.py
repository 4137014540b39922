"""Align the weather phrases of the two English hourly feeds with the Chinese daily terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lead,
    least,
    row_number,
    split,
    sqrt,
    try_divide,
    zeroifnull,
)

from skyledger.analytics.crosswalk import build_city_code_lookup, hourly_feed_name
from skyledger.analytics.daily_text import TRANSITION_PATTERN
from skyledger.analytics.first_rows import deduplicate_daily, deduplicate_hourly
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_as_table

_DAY_KEY = ["code", "wdate"]
_PHRASE_KEY = ["feed", "phrase"]


def align_phrases(
    daily: DataFrame,
    hourly: DataFrame,
    areas: DataFrame,
    min_association: float = 0.15,
    min_margin: float = 0.05,
    min_days: int = 5,
) -> DataFrame:
    """Return the most strongly associated ``daily_term`` for each ``phrase`` of each hourly ``feed``.

    Co-occurrence is counted over the distinct (city code, date) pairs present in both the feed and the daily history,
    regardless of how often a city reports. ``phrase_days`` counts the days with the phrase, ``shared_days`` counts
    those that also have the term, and ``share`` is ``shared_days / phrase_days``. ``association`` is the Pearson
    correlation between the phrase and term indicators, or 0 if either is present on every day. ``margin`` is the
    term's lead over the second-ranked term. Ties are broken by term in ascending order.

    A pair is ``reliable`` if it meets all three thresholds and no other phrase in the feed scores higher for the term
    on association times observations. The association threshold rejects placeholders such as ``N/A``, which occur in
    any weather. The score rejects phrases such as fog, which correlates with rain but is reported less often than
    rain on rainy days.
    """
    city_codes = build_city_code_lookup(daily, hourly, areas)
    terms = checkpoint_as_table(_extract_daily_terms(daily, city_codes))
    phrases = checkpoint_as_table(
        _count_hourly_phrases(hourly, city_codes).join(
            terms.hint("merge"), _DAY_KEY, "left_semi"
        )
    )
    feed_days = phrases.select("feed", *_DAY_KEY).distinct()
    pairs = phrases.join(terms.hint("merge"), _DAY_KEY).groupBy(
        *_PHRASE_KEY, "daily_term"
    )
    scored = pairs.agg(
        count("*").alias("shared_days"), F.sum("observations").alias("observations")
    )
    for count_col, df, group_cols in (
        ("phrase_days", phrases, _PHRASE_KEY),
        (
            "term_days",
            feed_days.join(terms.hint("merge"), _DAY_KEY),
            ["feed", "daily_term"],
        ),
        ("days", feed_days, ["feed"]),
    ):
        scored = scored.join(
            df.groupBy(group_cols).agg(count("*").alias(count_col)), group_cols
        )

    n_shared, n_phrase, n_term, n_total = (
        col(f"{prefix}days").cast("double")
        for prefix in ("shared_", "phrase_", "term_", "")
    )
    correlation = try_divide(
        n_total * n_shared - n_phrase * n_term,
        sqrt(n_phrase * (n_total - n_phrase) * n_term * (n_total - n_term)),
    )
    rank_window = Window.partitionBy(_PHRASE_KEY).orderBy(
        desc("association"), "daily_term"
    )
    margin = col("association") - lead("association", 1, 0.0).over(rank_window)
    scored = scored.withColumns(
        {"share": n_shared / n_phrase, "association": zeroifnull(correlation)}
    )
    best_matches = scored.withColumns(
        {"place": row_number().over(rank_window), "margin": margin}
    ).filter("place = 1")

    thresholds = {
        "shared_days": min_days,
        "association": min_association,
        "margin": min_margin,
    }
    weighted_score = col("association") * col("observations")
    is_top_phrase = weighted_score == F.max(weighted_score).over(
        Window.partitionBy("feed", "daily_term")
    )
    reliable = least(
        is_top_phrase, *(col(name) >= minimum for name, minimum in thresholds.items())
    ).alias("reliable")
    return best_matches.select(
        *_PHRASE_KEY,
        "phrase_days",
        "daily_term",
        "shared_days",
        "share",
        "association",
        "margin",
        reliable,
    )


def _count_hourly_phrases(hourly: DataFrame, city_codes: Lookup) -> DataFrame:
    observations = deduplicate_hourly(hourly, "source", "weather").select(
        col("area").alias("area_name"),
        col("obs_time").cast("date").alias("wdate"),
        hourly_feed_name().alias("feed"),
        col("weather").alias("phrase"),
    )
    area_counts = (
        observations.filter("feed is not null and phrase != ''")
        .groupBy("area_name", "wdate", *_PHRASE_KEY)
        .count()
    )
    return (
        city_codes.join(area_counts, "wdate")
        .groupBy(*_DAY_KEY, *_PHRASE_KEY)
        .agg(F.sum("count").alias("observations"))
    )


def _extract_daily_terms(daily: DataFrame, city_codes: Lookup) -> DataFrame:
    city_days = city_codes.join(deduplicate_daily(daily, "weather"), "wdate")
    terms = city_days.select(
        *_DAY_KEY, explode(split("weather", TRANSITION_PATTERN)).alias("daily_term")
    )
    return terms.filter("daily_term != ''").distinct()
