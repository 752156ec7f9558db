"""Views over the scored players: rankings, shortlists, dashboard filters, summaries.

All inputs are player-grain frames from ``scoring.scored_players`` (one row
per eligible player, with profile columns), so these steps never touch the
appearance rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, FEATURES, STANDARD_RUN_DATE, ScoringConfig, Weights
from talentscan.functions import scoring as S
from talentscan.operators import ranking
from talentscan.operators.scoring import SCORING_SQL, scoring_sql

def best_first() -> tuple:
    """Highest score first, NULL scores last, ties by smaller player id."""
    return (F.col("gem_score").desc_nulls_last(), F.col("player_id").asc())


def top_gems(scored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best scores, NULL scores last, ties by smaller player id."""
    return ranking.top_k(scored.select("player_id", "gem_score"), best_first(), k).select(
        F.col("score_rank").cast("int"), "player_id", "gem_score"
    )


TOP_DETAIL_COLUMNS = (
    "name",
    "date_of_birth",
    "position",
    "sub_position",
    "foot",
    "height_in_cm",
    "contract_expiration_date",
    "market_value_in_eur",
    "current_club_name",
    "image_url",
    "url",
)


def top_gem_details(scored: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """Profile rows of the top ``k`` players, joined without collecting ids.

    The top-k side holds at most ``k`` rows, so it is broadcast.
    """
    top = top_gems(scored, k)
    details = profiles.select("player_id", *TOP_DETAIL_COLUMNS)
    return details.join(F.broadcast(top), "player_id").select(
        "score_rank", "player_id", "gem_score", *TOP_DETAIL_COLUMNS
    )


def undervalued_shortlist(
    scored: DataFrame, min_score: float = 3.0, max_value: float = 1_000_000.0, k: int = 20
) -> DataFrame:
    """High scorers at a known, low market value; an unknown value is never free."""
    keep = (F.col("gem_score") >= min_score) & (F.col("market_value_in_eur") <= max_value)
    order = (F.col("gem_score").desc(), F.col("market_value_in_eur").asc(), F.col("player_id").asc())
    picked = scored.filter(keep).select("player_id", "gem_score", "market_value_in_eur")
    return ranking.top_k(picked, order, k).select(
        F.col("score_rank").cast("int"), "player_id", "gem_score", "market_value_in_eur"
    )


def report_filter(
    rows: DataFrame,
    age: tuple[int, int] | None = None,
    market_value: tuple[float, float] | None = None,
    height: tuple[int, int] | None = None,
    sub_positions: Iterable[str] | None = None,
) -> DataFrame:
    """The dashboard's filters; each given range is inclusive and NULL fails it."""
    out = rows
    for column, bounds in (("age", age), ("market_value_in_eur", market_value), ("height_in_cm", height)):
        if bounds is not None:
            out = out.filter(F.col(column).between(bounds[0], bounds[1]))
    if sub_positions is not None:
        out = out.filter(F.col("sub_position").isin(*list(sub_positions)))
    return out.select("player_id", "age", "market_value_in_eur", "sub_position", "height_in_cm", "gem_score")


# Highlight labels and the bonus each one reads, in display order.
HIGHLIGHTS = (
    ("expiring_contract", "contract_bonus"),
    ("two_footed", "ambi_bonus"),
    ("european_experience", "euro_bonus"),
)


def report_highlights(scored: DataFrame) -> DataFrame:
    """Comma-joined labels for players with at least one highlighted bonus."""
    labels = [F.when(F.col(bonus) == 1, F.lit(label)) for label, bonus in HIGHLIGHTS]
    any_flag = F.greatest(*[F.col(bonus) for _, bonus in HIGHLIGHTS]) == 1
    return scored.filter(any_flag).select("player_id", F.concat_ws(",", *labels).alias("highlights"), "gem_score")


def score_vs_value(scored: DataFrame) -> DataFrame:
    """Score against ``ln(value + 1)`` where both are known and the value exceeds -1."""
    keep = F.col("gem_score").isNotNull() & F.col("market_value_in_eur").isNotNull() & (
        F.col("market_value_in_eur") > -1
    )
    return scored.filter(keep).select(
        "player_id",
        "gem_score",
        "market_value_in_eur",
        S.log_value(F.col("market_value_in_eur")).alias("market_value_log"),
    )


def score_value_bins(points: DataFrame, score_width: float = 1.0, value_width: float = 0.5) -> DataFrame:
    """Two-dimensional histogram of score against log value."""
    return (
        points.groupBy(
            F.floor(F.col("gem_score") / F.lit(score_width)).alias("score_bin"),
            F.floor(F.col("market_value_log") / F.lit(value_width)).alias("value_bin"),
        )
        .agg(F.count(F.lit(1)).alias("players"))
    )


def top_by_sub_position(scored: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best players of each sub-position (NULL is its own group)."""
    picked = scored.select("sub_position", "player_id", "gem_score")
    ranked = ranking.top_k_per_group(picked, ["sub_position"], best_first(), k, "player_id", "position_rank")
    return ranked.select("sub_position", F.col("position_rank").cast("int"), "player_id", "gem_score")


def score_percentiles(scored: DataFrame) -> DataFrame:
    """Each scored player's share of the others with a strictly lower score."""
    ranked = ranking.percent_below(scored.select("player_id", "gem_score"), "gem_score", "player_id", "score_percentile")
    return ranked.select("player_id", "gem_score", "score_percentile")


def peer_percentiles(scored: DataFrame) -> DataFrame:
    """Each scored player's percentile of score among players of the same sub-position."""
    picked = scored.select("sub_position", "player_id", "gem_score")
    ranked = ranking.percent_below_within(picked, ["sub_position"], "gem_score", "player_id", "peer_percentile")
    return ranked.select("player_id", "sub_position", "gem_score", "peer_percentile")


def contract_expiry_watchlist(scored: DataFrame, as_of: dt.date | str, days: int = 180) -> DataFrame:
    """Eligible players whose contract ends on or after the run date and within ``days``."""
    left = S.days_between(S.as_date(as_of), F.col("contract_expiration_date"))
    return (
        scored.select("player_id", "contract_expiration_date", left.alias("days_left"), "gem_score")
        .filter((F.col("days_left") >= 0) & (F.col("days_left") < days))
        .orderBy("days_left", "player_id")
    )


def club_gem_summary(scored: DataFrame) -> DataFrame:
    """Eligible players per current club with their mean and best score."""
    best_key = F.struct(
        F.col("gem_score").isNotNull().alias("has_score"),
        F.coalesce(F.col("gem_score"), F.lit(0.0)).alias("score"),
        (-F.col("player_id")).alias("smaller_id"),
    )
    return scored.groupBy("current_club_id").agg(
        F.count(F.lit(1)).alias("eligible_players"),
        F.avg("gem_score").alias("mean_score"),
        F.max_by(F.col("player_id"), best_key).alias("best_player_id"),
    )


def nationality_summary(cohort: DataFrame, scored: DataFrame) -> DataFrame:
    """Cohort size, eligible count and mean score per citizenship country."""
    scores = scored.select("player_id", F.lit(1).alias("_eligible"), "gem_score")
    joined = cohort.select("player_id", "country_of_citizenship").join(scores, "player_id", "left")
    return joined.groupBy("country_of_citizenship").agg(
        F.count(F.lit(1)).alias("cohort"),
        F.count("_eligible").alias("eligible"),
        F.avg("gem_score").alias("mean_score"),
    )


def weight_sets(base: Weights | None = None) -> dict[str, Weights]:
    """Named weight sets: the default, goals only, no bonuses and a card-averse variant."""
    base = base or DEFAULT.weights
    zero = Weights(**{name: 0.0 for name, _ in base.items()})
    return {
        "default": base,
        "goals_only": Weights(**{**zero.__dict__, "goals_p90": 1.0}),
        "no_bonus": Weights(
            **{**base.__dict__, "ambi_bonus": 0.0, "height_bonus": 0.0, "euro_bonus": 0.0, "contract_bonus": 0.0}
        ),
        "card_averse": Weights(**{**base.__dict__, "yellows_p90": -3.0, "reds_p90": -15.0}),
    }


def weighted_score_grid(features: DataFrame, sets: Mapping[str, Weights]) -> DataFrame:
    """Scores and distinct ranks of every player under each named weight set.

    The weight sets are exploded per player (a fixed, small multiplier), so
    all sets are scored in one pass and ranked in one distributed sort.
    """
    names = list(sets)
    score_by_set = F.array(
        *[F.struct(F.lit(name).alias("weight_set"), S.weighted_score(sets[name]).alias("gem_score")) for name in names]
    )
    long = features.select("player_id", F.explode(score_by_set).alias("_s")).select(
        "_s.weight_set", "player_id", "_s.gem_score"
    )
    ranked = ranking.rank_within(long, ["weight_set"], best_first(), "score_rank", bounded_groups=True)
    return ranked.select("weight_set", "player_id", "gem_score", "score_rank")


def report_diff(scores_a: DataFrame, scores_b: DataFrame) -> DataFrame:
    """Who entered, who left and how scores moved between two runs."""
    a = scores_a.select("player_id", F.lit(True).alias("_in_a"), F.col("gem_score").alias("score_a"))
    b = scores_b.select("player_id", F.lit(True).alias("_in_b"), F.col("gem_score").alias("score_b"))
    both = a.join(b, "player_id", "full")
    status = (
        F.when(F.col("_in_a") & F.col("_in_b"), "stayed").when(F.col("_in_b"), "entered").otherwise("left")
    )
    return both.select(
        "player_id",
        status.alias("status"),
        "score_a",
        "score_b",
        (F.col("score_b") - F.col("score_a")).alias("score_change"),
    )


def shortlist_changes(shortlist_a: DataFrame, shortlist_b: DataFrame) -> DataFrame:
    """Who entered or left the shortlist between two runs, and how ranks and scores moved.

    ``rank_change`` is positive when a player climbed (a smaller rank at b).
    """
    a = shortlist_a.select(
        "player_id", F.col("score_rank").alias("rank_a"), F.col("gem_score").alias("score_a")
    )
    b = shortlist_b.select(
        "player_id", F.col("score_rank").alias("rank_b"), F.col("gem_score").alias("score_b")
    )
    both = a.join(b, "player_id", "full")
    status = (
        F.when(F.col("rank_a").isNotNull() & F.col("rank_b").isNotNull(), "stayed")
        .when(F.col("rank_b").isNotNull(), "entered")
        .otherwise("left")
    )
    return both.select(
        "player_id",
        status.alias("status"),
        "rank_a",
        "rank_b",
        (F.col("rank_a") - F.col("rank_b")).alias("rank_change"),
        "score_a",
        "score_b",
        (F.col("score_b") - F.col("score_a")).alias("score_change"),
    )


def breakout_candidates(scored: DataFrame, form: DataFrame) -> DataFrame:
    """Each eligible player's latest rolling form next to the career scoring rate.

    The latest form row per player comes from one aggregation (latest by
    date, then appearance id), which combines partially before the shuffle.
    """
    latest = form.groupBy("player_id").agg(
        F.max_by(
            F.struct("window_games", "window_minutes", "window_goals", "form_p90"),
            F.struct("date", "appearance_id"),
        ).alias("_f")
    )
    joined = scored.select("player_id", F.col("goals_p90").alias("career_goals_p90")).join(latest, "player_id")
    return joined.select(
        "player_id",
        "career_goals_p90",
        F.col("_f.window_games").alias("recent_games"),
        F.col("_f.window_minutes").alias("recent_minutes"),
        F.col("_f.window_goals").alias("recent_goals"),
        F.col("_f.form_p90").alias("recent_form_p90"),
        (F.col("_f.form_p90") - F.col("career_goals_p90")).alias("form_delta"),
    )


def weekly_run_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every date from ``first`` to ``last`` stepping one week."""
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=7)
    return out


def backfill_candidates(profiles: DataFrame, run_dates: Sequence[dt.date], config: ScoringConfig = DEFAULT) -> DataFrame:
    """Attackers who can be in the age range on some run date."""
    oldest = F.date_sub(S.as_date(min(run_dates)), int((config.max_age + 1) * 365.25) + 2)
    youngest = F.date_sub(S.as_date(max(run_dates)), int(config.min_age * 365.25) - 2)
    return profiles.filter((F.col("position") == config.position) & F.col("date_of_birth").between(oldest, youngest))


def backfill_scores(
    profiles: DataFrame,
    totals: DataFrame,
    run_dates: Sequence[dt.date],
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Scores at many run dates in one plan.

    Attackers whose age can fall in range on some run date are joined once to
    the totals of players with enough playing time, then exploded over the run
    dates (a fixed parameter list). ``totals`` with an ``as_of`` column differ
    from date to date and bring the dates themselves.
    """
    return backfill_features(profiles, totals, run_dates, config).select("as_of", "player_id", "age", "gem_score")


def backfill_features(
    profiles: DataFrame,
    totals: DataFrame,
    run_dates: Sequence[dt.date],
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """``backfill_scores`` with the eight features behind each score."""
    dates = F.array(*[S.as_date(d) for d in run_dates])
    # Only they are multiplied by the dates.
    candidates = backfill_candidates(profiles, run_dates, config)
    minutes_per_year = F.try_divide(F.col("total_minutes"), F.col("distinct_years"))
    per_date = candidates.join(totals.filter(minutes_per_year >= F.lit(float(config.min_minutes))), "player_id")
    if "as_of" not in totals.columns:
        per_date = per_date.select("*", F.explode(dates).alias("as_of"))
    joined = per_date.withColumn("age", S.age_at(F.col("date_of_birth"), F.col("as_of"))).filter(
        F.col("age").between(config.min_age, config.max_age)
    )
    bonus = [
        S.euro_bonus(F.col("european_appearances"), config.euro_min_appearances).alias("euro_bonus"),
        S.ambi_bonus(F.col("foot")).alias("ambi_bonus"),
        S.height_bonus(F.col("sub_position"), F.col("height_in_cm"), config.height_over, config.wingers).alias(
            "height_bonus"
        ),
        S.contract_bonus(F.col("contract_expiration_date"), F.col("as_of"), config.contract_days).alias(
            "contract_bonus"
        ),
    ]
    featured = joined.select("as_of", "player_id", "age", *[F.col(f) for f in FEATURES[:4]], *bonus)
    return featured.withColumn("gem_score", S.weighted_score(config.weights))


# Reference SQL (DuckDB) for the views, over the scoring chain's expressions.
def _with_scoring(body: str, ctes: str | None = None) -> str:
    return "WITH " + (ctes or SCORING_SQL) + "\n" + body


_SHORTLIST_BODY = """
SELECT CAST(row_number() OVER (ORDER BY g.gem_score DESC, s.market_value_in_eur, g.player_id) AS INTEGER)
    AS score_rank, g.player_id, g.gem_score, s.market_value_in_eur
FROM gem_scores g JOIN scored s ON g.player_id = s.player_id
WHERE g.gem_score >= 3.0 AND s.market_value_in_eur <= 1000000
QUALIFY score_rank <= 20"""


TOP_GEMS_SQL = _with_scoring("""
SELECT CAST(row_number() OVER (ORDER BY gem_score DESC NULLS LAST, player_id) AS INTEGER) AS score_rank,
  player_id, gem_score
FROM gem_scores QUALIFY score_rank <= 5""")

TOP_GEM_DETAILS_SQL = _with_scoring("""
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY gem_score DESC NULLS LAST, player_id) AS INTEGER) AS score_rank,
    player_id, gem_score
  FROM gem_scores QUALIFY score_rank <= 5)
SELECT t.score_rank, t.player_id, t.gem_score, p.name, p.date_of_birth, p.position, p.sub_position, p.foot,
  p.height_in_cm, p.contract_expiration_date, p.market_value_in_eur, p.current_club_name, p.image_url, p.url
FROM top t JOIN player_profiles p ON t.player_id = p.player_id""")

UNDERVALUED_SHORTLIST_SQL = _with_scoring(_SHORTLIST_BODY)

REPORT_FILTER_SQL = _with_scoring("""
SELECT player_id, age, market_value_in_eur, sub_position, height_in_cm, gem_score FROM report_rows
WHERE age BETWEEN 18 AND 21 AND market_value_in_eur BETWEEN 0 AND 5000000
  AND height_in_cm BETWEEN 175 AND 190 AND sub_position IN ('Centre-Forward', 'Second Striker')""")

REPORT_HIGHLIGHTS_SQL = _with_scoring("""
SELECT player_id,
  concat_ws(',', CASE WHEN contract_bonus = 1 THEN 'expiring_contract' END,
    CASE WHEN ambi_bonus = 1 THEN 'two_footed' END,
    CASE WHEN euro_bonus = 1 THEN 'european_experience' END) AS highlights,
  gem_score
FROM gem_scores WHERE contract_bonus = 1 OR ambi_bonus = 1 OR euro_bonus = 1""")

SCORE_VS_VALUE_SQL = _with_scoring("""
, points AS (
  SELECT g.player_id, g.gem_score, s.market_value_in_eur, ln(s.market_value_in_eur + 1) AS market_value_log
  FROM gem_scores g JOIN scored s ON g.player_id = s.player_id
  WHERE g.gem_score IS NOT NULL AND s.market_value_in_eur IS NOT NULL AND s.market_value_in_eur > -1)
SELECT * FROM points""")

SCORE_VALUE_BINS_SQL = SCORE_VS_VALUE_SQL.replace(
    "SELECT * FROM points",
    """SELECT CAST(floor(gem_score / 1.0) AS BIGINT) AS score_bin, CAST(floor(market_value_log / 0.5) AS BIGINT)
  AS value_bin, count(*) AS players
FROM points GROUP BY ALL""",
)

TOP_BY_SUB_POSITION_SQL = _with_scoring("""
SELECT sub_position, CAST(row_number() OVER (PARTITION BY sub_position ORDER BY gem_score DESC NULLS LAST,
    player_id) AS INTEGER) AS position_rank, player_id, gem_score
FROM (SELECT s.sub_position, g.player_id, g.gem_score FROM gem_scores g JOIN scored s ON g.player_id = s.player_id)
QUALIFY position_rank <= 3""")

SCORE_PERCENTILES_SQL = _with_scoring("""
SELECT player_id, gem_score,
  CASE WHEN count(*) OVER () = 1 THEN 0.0
       ELSE (rank() OVER (ORDER BY gem_score) - 1) / (count(*) OVER () - 1) END AS score_percentile
FROM gem_scores WHERE gem_score IS NOT NULL""")

CONTRACT_EXPIRY_WATCHLIST_SQL = _with_scoring("""
SELECT g.player_id, s.contract_expiration_date,
  CAST(datediff('day', DATE '""" + STANDARD_RUN_DATE + """', s.contract_expiration_date) AS INTEGER) AS days_left,
  g.gem_score
FROM gem_scores g JOIN scored s ON g.player_id = s.player_id
WHERE datediff('day', DATE '""" + STANDARD_RUN_DATE + """', s.contract_expiration_date) BETWEEN 0 AND 179""")

CLUB_GEM_SUMMARY_SQL = _with_scoring("""
SELECT s.current_club_id, count(*) AS eligible_players, avg(g.gem_score) AS mean_score,
  arg_min(g.player_id, (g.gem_score IS NULL, -coalesce(g.gem_score, 0), g.player_id)) AS best_player_id
FROM gem_scores g JOIN scored s ON g.player_id = s.player_id GROUP BY s.current_club_id""")

NATIONALITY_SUMMARY_SQL = _with_scoring("""
SELECT c.country_of_citizenship, count(*) AS cohort, count(g.player_id) AS eligible, avg(g.gem_score) AS mean_score
FROM cohort_members c LEFT JOIN gem_scores g ON c.player_id = g.player_id
GROUP BY c.country_of_citizenship""")

WEIGHTED_SCORE_GRID_SQL = _with_scoring("""
, grid AS (
  SELECT 'default' AS weight_set, player_id, gem_score FROM gem_scores
  UNION ALL SELECT 'goals_only', player_id,
    goals_p90 * 1.0::DOUBLE + assists_p90 * 0.0::DOUBLE + ambi_bonus * 0.0::DOUBLE + height_bonus * 0.0::DOUBLE
    + euro_bonus * 0.0::DOUBLE + contract_bonus * 0.0::DOUBLE + yellows_p90 * 0.0::DOUBLE + reds_p90 * 0.0::DOUBLE
    FROM gem_scores
  UNION ALL SELECT 'no_bonus', player_id,
    goals_p90 * 5.0::DOUBLE + assists_p90 * 3.0::DOUBLE + ambi_bonus * 0.0::DOUBLE + height_bonus * 0.0::DOUBLE
    + euro_bonus * 0.0::DOUBLE + contract_bonus * 0.0::DOUBLE + yellows_p90 * (-1.0)::DOUBLE
    + reds_p90 * (-5.0)::DOUBLE FROM gem_scores
  UNION ALL SELECT 'card_averse', player_id,
    goals_p90 * 5.0::DOUBLE + assists_p90 * 3.0::DOUBLE + ambi_bonus * 2.0::DOUBLE + height_bonus * 1.0::DOUBLE
    + euro_bonus * 1.0::DOUBLE + contract_bonus * 0.5::DOUBLE + yellows_p90 * (-3.0)::DOUBLE
    + reds_p90 * (-15.0)::DOUBLE FROM gem_scores)
SELECT weight_set, player_id, gem_score,
  CAST(row_number() OVER (PARTITION BY weight_set ORDER BY gem_score DESC NULLS LAST, player_id) AS INTEGER)
    AS score_rank
FROM grid""")


SHORTLIST_CHANGES_SQL = (
    "WITH a AS (WITH "
    + scoring_sql(as_of="2026-06-01")
    + _SHORTLIST_BODY
    + "), b AS (WITH "
    + scoring_sql(as_of="2026-12-01")
    + _SHORTLIST_BODY
    + """)
SELECT coalesce(a.player_id, b.player_id) AS player_id,
  CASE WHEN a.player_id IS NOT NULL AND b.player_id IS NOT NULL THEN 'stayed'
       WHEN b.player_id IS NOT NULL THEN 'entered' ELSE 'left' END AS status,
  a.score_rank AS rank_a, b.score_rank AS rank_b, a.score_rank - b.score_rank AS rank_change,
  a.gem_score AS score_a, b.gem_score AS score_b, b.gem_score - a.gem_score AS score_change
FROM a FULL JOIN b ON a.player_id = b.player_id"""
)

PEER_PERCENTILES_SQL = _with_scoring("""
SELECT g.player_id, s.sub_position, g.gem_score,
  CASE WHEN count(*) OVER w = 1 THEN 0.0
       ELSE (rank() OVER (w ORDER BY g.gem_score) - 1) / (count(*) OVER w - 1) END AS peer_percentile
FROM gem_scores g JOIN scored s ON g.player_id = s.player_id
WHERE g.gem_score IS NOT NULL
WINDOW w AS (PARTITION BY s.sub_position)""")
