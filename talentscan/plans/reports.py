"""Report views: rankings, shortlists, dashboard filters and comparisons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscan.config import STANDARD_RUN_DATE
from talentscan.operators import backtest, ingest, players, scoring, valuations, views
from talentscan.operators import summaries as summary
from talentscan.operators.ingest import CURRENT_APPEARANCES_SQL, PLAYER_PROFILES_SQL
from talentscan.operators.players import PLAYER_TOTALS_SQL
from talentscan.plans.scouting import SCORING_COLUMNS, RunDate, load_current_appearances, load_profiles, scored
from talentscan.session import checkpoint_root, work_dir
from talentscan.sources.tables import read_table


def top_gems(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE, k: int = 5) -> DataFrame:
    """The ``k`` best-scoring eligible players."""
    return views.top_gems(scored(spark, tables_dir, as_of), k)


def top_gem_details(
    spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE, k: int = 5
) -> DataFrame:
    """Full profile rows of the ``k`` best-scoring players."""
    return views.top_gem_details(scored(spark, tables_dir, as_of), load_profiles(spark, tables_dir), k)


def undervalued_shortlist(
    spark: SparkSession,
    tables_dir: str,
    as_of: RunDate = STANDARD_RUN_DATE,
    min_score: float = 3.0,
    max_value: float = 1_000_000.0,
    k: int = 20,
) -> DataFrame:
    """High scorers at a known, low market value, best first."""
    return views.undervalued_shortlist(scored(spark, tables_dir, as_of), min_score, max_value, k)


def report_filter(
    spark: SparkSession,
    tables_dir: str,
    as_of: RunDate = STANDARD_RUN_DATE,
    age=(18, 21),
    market_value=(0.0, 5_000_000.0),
    height=(175, 190),
    sub_positions=("Centre-Forward", "Second Striker"),
) -> DataFrame:
    """The report rows passing the dashboard's age, value, height and sub-position filters."""
    rows = scoring.report_rows(scored(spark, tables_dir, as_of), as_of)
    return views.report_filter(rows, age, market_value, height, sub_positions)


def report_highlights(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Eligible players labelled with an expiring contract, two good feet or European experience."""
    return views.report_highlights(scored(spark, tables_dir, as_of))


def score_vs_value(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Score against log market value, the data behind the value scatter."""
    return views.score_vs_value(scored(spark, tables_dir, as_of))


def score_value_bins(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Two-dimensional histogram of score against log value."""
    return views.score_value_bins(views.score_vs_value(scored(spark, tables_dir, as_of)))


def top_by_sub_position(
    spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE, k: int = 3
) -> DataFrame:
    """The ``k`` best players of each sub-position."""
    return views.top_by_sub_position(scored(spark, tables_dir, as_of), k)


def score_percentiles(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Each scored player's percentile among all scored eligible players."""
    return views.score_percentiles(scored(spark, tables_dir, as_of))


def peer_percentiles(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Each scored player's percentile among eligible players of the same sub-position."""
    return views.peer_percentiles(scored(spark, tables_dir, as_of))


def contract_expiry_watchlist(
    spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE, days: int = 180
) -> DataFrame:
    """Eligible players whose contract ends within ``days`` days of the run date."""
    return views.contract_expiry_watchlist(scored(spark, tables_dir, as_of), as_of, days)


def club_gem_summary(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Eligible players per club, with their mean and best score."""
    return views.club_gem_summary(scored(spark, tables_dir, as_of))


def nationality_summary(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Cohort size, eligible count and mean score per citizenship country."""
    cohort = scoring.cohort_members(load_profiles(spark, tables_dir), as_of)
    return views.nationality_summary(cohort, scored(spark, tables_dir, as_of))


def weighted_score_grid(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Scores and ranks of every eligible player under several named weight sets."""
    return views.weighted_score_grid(scored(spark, tables_dir, as_of), views.weight_sets())


def report_diff(
    spark: SparkSession, tables_dir: str, as_of_a: RunDate = "2026-06-01", as_of_b: RunDate = "2026-12-01"
) -> DataFrame:
    """Who entered, left or stayed between two run dates, and how scores moved."""
    return views.report_diff(
        scoring.gem_scores(scored(spark, tables_dir, as_of_a)), scoring.gem_scores(scored(spark, tables_dir, as_of_b))
    )


def shortlist_changes(
    spark: SparkSession, tables_dir: str, as_of_a: RunDate = "2026-06-01", as_of_b: RunDate = "2026-12-01"
) -> DataFrame:
    """How the undervalued shortlist changed between two run dates."""
    return views.shortlist_changes(
        views.undervalued_shortlist(scored(spark, tables_dir, as_of_a)),
        views.undervalued_shortlist(scored(spark, tables_dir, as_of_b)),
    )


def report_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2026, 1, 5),
    last: dt.date = dt.date(2026, 12, 28),
) -> DataFrame:
    """Scores at every weekly run date between ``first`` and ``last``."""
    totals = players.with_rates(players.player_totals(load_current_appearances(spark, tables_dir, SCORING_COLUMNS)))
    dates = views.weekly_run_dates(first, last)
    return views.backfill_scores(load_profiles(spark, tables_dir), totals, dates)


SEASON_ENDS = tuple(dt.date(year, 7, 1) for year in range(2015, 2026))


def _grown_players(spark: SparkSession, tables_dir: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """Scores and features as they were known on each run date, with the growth of the market value afterwards."""
    typed, profiles = ingest.typed_appearances(read_table(spark, tables_dir, "appearances")), load_profiles(spark, tables_dir)
    totals = players.with_rates(backtest.known_totals(typed, run_dates, among=views.backfill_candidates(profiles, run_dates)))
    scores = views.backfill_features(profiles, totals, run_dates)
    points = valuations.valuation_points(read_table(spark, tables_dir, "season_valuations"))
    return backtest.with_growth(scores, points, run_dates)


def score_backtest(spark: SparkSession, tables_dir: str, run_dates: Sequence[dt.date] = SEASON_ENDS) -> DataFrame:
    """How market values grew in the year after each season's end, by fifth of the score as it was known then."""
    return backtest.growth_by_score(_grown_players(spark, tables_dir, run_dates))


def weights_from_growth(spark: SparkSession, tables_dir: str, run_dates: Sequence[dt.date] = SEASON_ENDS) -> DataFrame:
    """What each scoring feature was worth in later growth of the market value, beside its weight in the score."""
    return backtest.weights_from_growth(_grown_players(spark, tables_dir, run_dates))


def report_restatements(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2026, 1, 5),
    last: dt.date = dt.date(2026, 12, 28),
) -> DataFrame:
    """How rows that were scraped late, or corrected, have changed each weekly report since its run date."""
    dates, profiles = views.weekly_run_dates(first, last), load_profiles(spark, tables_dir)
    typed = ingest.typed_appearances(read_table(spark, tables_dir, "appearances"))
    candidates = views.backfill_candidates(profiles, dates)

    def scores(seen) -> DataFrame:
        return views.backfill_scores(profiles, players.with_rates(backtest.known_totals(typed, dates, seen=seen, among=candidates)), dates)

    def played(day):
        return F.col("date") < day

    return backtest.restatements(scores(lambda day: played(day) & backtest.scraped_before(day)), scores(played))


def score_quantiles_over_spans(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2026, 1, 5),
    last: dt.date = dt.date(2026, 12, 28),
    store: str | None = None,
) -> DataFrame:
    """Typical scores over every span of weekly reports, answered from one stored summary per report."""
    path, dates = store or work_dir(spark, "score_summaries"), views.weekly_run_dates(first, last)
    checkpoint_root(spark)
    summaries = summary.score_summaries(report_backfill(spark, tables_dir, first, last)).checkpoint()
    summary.store_summaries(summaries, path, dates)
    return summary.quantiles_over_spans(spark, path, dates)


# Reference SQL (DuckDB).
REPORT_DIFF_SQL = (
    "WITH a AS (" + scoring.gem_scores_sql("2026-06-01") + "), b AS (" + scoring.gem_scores_sql("2026-12-01") + ")"
    + """
SELECT coalesce(a.player_id, b.player_id) AS player_id,
  CASE WHEN a.player_id IS NOT NULL AND b.player_id IS NOT NULL THEN 'stayed'
       WHEN b.player_id IS NOT NULL THEN 'entered' ELSE 'left' END AS status,
  a.gem_score AS score_a, b.gem_score AS score_b, b.gem_score - a.gem_score AS score_change
FROM a FULL JOIN b ON a.player_id = b.player_id"""
)

REPORT_BACKFILL_SQL = "WITH " + CURRENT_APPEARANCES_SQL + "," + PLAYER_PROFILES_SQL + "," + PLAYER_TOTALS_SQL + """
, run_dates AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2026-01-05', DATE '2026-12-28', INTERVAL 7 DAY) t(d)),
aged AS (
  SELECT r.as_of, p.*, CAST(floor(datediff('day', p.date_of_birth, r.as_of) / 365.25::DOUBLE) AS BIGINT) AS age
  FROM player_profiles p, run_dates r WHERE p.position = 'Attack'),
feat AS (
  SELECT a.as_of, a.player_id, a.age,
    t.total_goals / NULLIF(t.total_minutes, 0) * 90 AS goals_p90,
    t.total_assists / NULLIF(t.total_minutes, 0) * 90 AS assists_p90,
    t.mean_yellows / NULLIF(t.total_minutes, 0) * 90 AS yellows_p90,
    t.mean_reds / NULLIF(t.total_minutes, 0) * 90 AS reds_p90,
    CAST(CASE WHEN t.european_appearances >= 10 THEN 1 ELSE 0 END AS DOUBLE) AS euro_bonus,
    CAST(CASE WHEN a.foot = 'both' THEN 1 ELSE 0 END AS DOUBLE) AS ambi_bonus,
    CAST(CASE WHEN a.sub_position IS NOT NULL AND a.sub_position NOT IN ('Right Winger', 'Left Winger')
      AND a.height_in_cm > 182 THEN 1 ELSE 0 END AS DOUBLE) AS height_bonus,
    CAST(CASE WHEN datediff('day', a.as_of, a.contract_expiration_date) < 365 THEN 1 ELSE 0 END AS DOUBLE)
      AS contract_bonus
  FROM aged a JOIN player_totals t ON a.player_id = t.player_id
  WHERE a.age BETWEEN 16 AND 23 AND t.total_minutes / NULLIF(t.distinct_years, 0) >= 450)
SELECT as_of, player_id, age,
  goals_p90 * 5.0::DOUBLE + assists_p90 * 3.0::DOUBLE + ambi_bonus * 2.0::DOUBLE + height_bonus * 1.0::DOUBLE
    + euro_bonus * 1.0::DOUBLE + contract_bonus * 0.5::DOUBLE + yellows_p90 * (-1.0)::DOUBLE
    + reds_p90 * (-5.0)::DOUBLE AS gem_score
FROM feat"""
