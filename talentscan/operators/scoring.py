"""Cohort selection, eligibility, features and the weighted score.

The whole chain is one plan: player totals (one aggregation of appearances)
are joined once to the cohort (one aggregation of profiles). Both sides are
already hash-partitioned by player id, so the join adds no shuffle, and every
later step is a projection or a filter on player-grain rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, FEATURES, STANDARD_RUN_DATE, ScoringConfig
from talentscan.functions import scoring as S
from talentscan.operators.ingest import CURRENT_APPEARANCES_SQL, PLAYER_PROFILES_SQL
from talentscan.operators.players import PLAYER_TOTALS_SQL, player_totals, with_rates

COHORT_COLUMNS = (
    "player_id",
    "age",
    "date_of_birth",
    "sub_position",
    "foot",
    "height_in_cm",
    "contract_expiration_date",
    "market_value_in_eur",
)


def cohort_members(profiles: DataFrame, as_of: dt.date | str, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Profiles of young attackers at the run date, every profile column plus age.

    Position is compared exactly; a NULL birth date or position never matches.
    """
    age = S.age_at(F.col("date_of_birth"), S.as_date(as_of))
    return profiles.select("*", age.alias("age")).filter(
        (F.col("position") == config.position) & F.col("age").between(config.min_age, config.max_age)
    )


def cohort_players(profiles: DataFrame, as_of: dt.date | str, config: ScoringConfig = DEFAULT) -> DataFrame:
    """The cohort with the columns scouts look at first."""
    return cohort_members(profiles, as_of, config).select(*COHORT_COLUMNS)


def age_bands(cohort: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Labels each cohort player with the youth band or the older band."""
    youth = f"{config.min_age}-{config.youth_max}"
    older = f"{config.youth_max + 1}-{config.max_age}"
    band = F.when(F.col("age") <= config.youth_max, F.lit(youth)).otherwise(F.lit(older))
    return cohort.select("player_id", "age", band.alias("age_band"))


def cohort_totals(
    cohort: DataFrame, current: DataFrame | None, config: ScoringConfig = DEFAULT, totals: DataFrame | None = None
) -> DataFrame:
    """Cohort players with appearances, joined to their totals and rates.

    Pass ``totals`` (columns of ``player_totals``) to score from totals kept
    elsewhere, such as incrementally maintained ones.
    """
    totals = with_rates(totals if totals is not None else player_totals(current, config), config)
    minutes_per_year = F.try_divide(F.col("total_minutes"), F.col("distinct_years"))
    return cohort.join(totals, "player_id").withColumn("average_minutes_per_year", minutes_per_year)


def playing_time(cohort: DataFrame, current: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Minutes, active years and minutes per active year of cohort players with games."""
    return cohort_totals(cohort, current, config).select(
        "player_id", "total_minutes", "distinct_years", "average_minutes_per_year"
    )


def is_eligible(config: ScoringConfig = DEFAULT):
    """The minutes-per-active-year rule as a predicate."""
    return F.col("average_minutes_per_year") >= F.lit(float(config.min_minutes))


def eligible_players(cohort: DataFrame, current: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Cohort players averaging at least ``min_minutes`` per active calendar year."""
    return playing_time(cohort, current, config).filter(is_eligible(config))


def bonus_columns(as_of: dt.date | str, config: ScoringConfig = DEFAULT) -> list:
    """The four 0/1 profile bonuses, unweighted."""
    on = S.as_date(as_of)
    return [
        S.euro_bonus(F.coalesce(F.col("european_appearances"), F.lit(0)), config.euro_min_appearances).alias(
            "euro_bonus"
        ),
        S.ambi_bonus(F.col("foot")).alias("ambi_bonus"),
        S.height_bonus(F.col("sub_position"), F.col("height_in_cm"), config.height_over, config.wingers).alias(
            "height_bonus"
        ),
        S.contract_bonus(F.col("contract_expiration_date"), on, config.contract_days).alias("contract_bonus"),
    ]


def profile_bonuses(
    cohort: DataFrame, current: DataFrame, as_of: dt.date | str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Bonuses for every cohort player; players without games get no European bonus."""
    counts = player_totals(current, config).select("player_id", "european_appearances")
    return cohort.join(counts, "player_id", "left").select("player_id", *bonus_columns(as_of, config))


def scored_players(
    cohort: DataFrame,
    current: DataFrame | None,
    as_of: dt.date | str,
    config: ScoringConfig = DEFAULT,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Eligible cohort players with every profile column, features and ``gem_score``.

    This is the fused scoring plan; the feature, score and report queries are
    projections of it.
    """
    eligible = cohort_totals(cohort, current, config, totals).filter(is_eligible(config))
    featured = eligible.select("*", *bonus_columns(as_of, config))
    return featured.withColumn("gem_score", S.weighted_score(config.weights))


def feature_table(scored: DataFrame) -> DataFrame:
    """The eight features per eligible player."""
    return scored.select("player_id", *FEATURES)


def gem_scores(scored: DataFrame) -> DataFrame:
    """The eight features and the weighted score per eligible player."""
    return scored.select("player_id", *FEATURES, "gem_score")


def documented_scores(scored: DataFrame) -> DataFrame:
    """The card rates, height bonus and score under the documented formula."""
    return scored.select("player_id", "yellows_p90", "reds_p90", "height_bonus", "gem_score")


def youth_exemption(
    cohort: DataFrame, current: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Every youth-band cohort player plus older players who pass the minutes rule.

    ``via`` tells which rule admitted each id; ids appear once, even without games.
    """
    youth = cohort.filter(F.col("age") <= config.youth_max).select("player_id", F.lit(True).alias("_youth"))
    passed = eligible_players(cohort, current, config).select("player_id", F.lit(True).alias("_minutes"))
    both = youth.join(passed, "player_id", "full")
    via = (
        F.when(F.col("_youth") & F.col("_minutes"), "both")
        .when(F.col("_youth"), "youth")
        .otherwise("minutes")
    )
    return both.select("player_id", via.alias("via"))


def cohort_appearances(cohort: DataFrame, current: DataFrame) -> DataFrame:
    """Every current appearance of a cohort player, with age and game year.

    A row-level join of the appearance fact with the player-grain cohort;
    adaptive execution broadcasts the cohort when its measured size allows,
    and splits a player with an outsized share of rows otherwise.
    """
    return current.join(cohort.select("player_id", "age"), "player_id").select(
        "appearance_id",
        "player_id",
        "age",
        "date",
        F.year("date").alias("year"),
        "competition_id",
        "minutes_played",
        "goals",
        "assists",
    )


def match_features(scored: DataFrame, current: DataFrame) -> DataFrame:
    """Per-game rows of eligible players: their rates and profile fanned out to each game."""
    per_player = scored.select(
        "player_id", "goals_p90", "assists_p90", "sub_position", "foot", "height_in_cm", "contract_expiration_date"
    )
    return current.join(per_player, "player_id").select(
        "appearance_id",
        "player_id",
        "goals_p90",
        "assists_p90",
        "sub_position",
        "foot",
        "height_in_cm",
        "contract_expiration_date",
        "competition_id",
        "yellow_cards",
        "red_cards",
    )


def per_game_features(matches: DataFrame, current_totals: DataFrame, as_of, config: ScoringConfig = DEFAULT):
    """The eight features on every game row, as a per-game table before collapsing.

    Card rates are each game's cards over career minutes, times 90; the
    bonuses repeat per game. ``current_totals`` supplies career minutes and
    European counts per player.
    """
    joined = matches.join(current_totals.select("player_id", "total_minutes", "european_appearances"), "player_id")
    return joined.select(
        "player_id",
        "goals_p90",
        "assists_p90",
        S.per_90(F.col("yellow_cards"), F.col("total_minutes")).alias("yellows_p90"),
        S.per_90(F.col("red_cards"), F.col("total_minutes")).alias("reds_p90"),
        *bonus_columns(as_of, config),
    )


def collapse_features(per_game: DataFrame, columns=None) -> DataFrame:
    """One row per player: the mean of each feature over its games, NULLs skipped."""
    names = list(columns or [c for c in per_game.columns if c != "player_id"])
    return per_game.groupBy("player_id").agg(*[F.avg(c).alias(c) for c in names])


REPORT_COLUMNS = (
    "player_id",
    *FEATURES,
    "gem_score",
    "market_value_in_eur",
    "name",
    "sub_position",
    "age",
    "height_in_cm",
    "image_url",
    "current_club_name",
    "url",
    "date",
)


def report_rows(scored: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The 19 report columns before export cleaning, stamped with the run date."""
    stamp = F.date_format(S.as_date(as_of), "yyyy-MM-dd").alias("date")
    return scored.select(*[stamp if c == "date" else F.col(c) for c in REPORT_COLUMNS])


def clean_for_export(df: DataFrame) -> DataFrame:
    """NULL and non-finite doubles become 0, NULL integers 0 and NULL text '0'."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType.typeName()
        if kind in ("double", "float"):
            c = F.coalesce(S.null_non_finite(c), F.lit(0.0))
        elif kind in ("integer", "long", "short", "byte"):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        elif kind == "string":
            c = F.coalesce(c, F.lit("0"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def scouting_report(scored: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The published report: one cleaned row per eligible player."""
    return clean_for_export(report_rows(scored, as_of))


def scoring_sql(card_rate: str = "mean", height_over: int = 182, as_of: str | None = None) -> str:
    """Reference SQL (DuckDB) for the scoring chain as common table expressions."""
    run = as_of or STANDARD_RUN_DATE
    yellows, reds = ("mean_yellows", "mean_reds") if card_rate == "mean" else ("total_yellows", "total_reds")
    return (
        CURRENT_APPEARANCES_SQL
        + ","
        + PLAYER_PROFILES_SQL
        + ","
        + PLAYER_TOTALS_SQL
        + f""",
cohort_members AS (
  SELECT *, CAST(floor(datediff('day', date_of_birth, DATE '{run}') / 365.25::DOUBLE) AS BIGINT) AS age
  FROM player_profiles
  WHERE position = 'Attack'
    AND floor(datediff('day', date_of_birth, DATE '{run}') / 365.25::DOUBLE) BETWEEN 16 AND 23
),
cohort_players AS (
  SELECT player_id, age, date_of_birth, sub_position, foot, height_in_cm, contract_expiration_date,
    market_value_in_eur
  FROM cohort_members
),
playing_time AS (
  SELECT c.player_id, t.total_minutes, t.distinct_years,
    t.total_minutes / NULLIF(t.distinct_years, 0) AS average_minutes_per_year
  FROM cohort_players c JOIN player_totals t ON c.player_id = t.player_id
),
eligible_players AS (SELECT * FROM playing_time WHERE average_minutes_per_year >= 450),
scored AS (
  SELECT m.*,
    t.total_goals / NULLIF(t.total_minutes, 0) * 90 AS goals_p90,
    t.total_assists / NULLIF(t.total_minutes, 0) * 90 AS assists_p90,
    t.{yellows} / NULLIF(t.total_minutes, 0) * 90 AS yellows_p90,
    t.{reds} / NULLIF(t.total_minutes, 0) * 90 AS reds_p90,
    CAST(CASE WHEN t.european_appearances >= 10 THEN 1 ELSE 0 END AS DOUBLE) AS euro_bonus,
    CAST(CASE WHEN m.foot = 'both' THEN 1 ELSE 0 END AS DOUBLE) AS ambi_bonus,
    CAST(CASE WHEN m.sub_position IS NOT NULL AND m.sub_position NOT IN ('Right Winger', 'Left Winger')
      AND m.height_in_cm > {height_over} THEN 1 ELSE 0 END AS DOUBLE) AS height_bonus,
    CAST(CASE WHEN datediff('day', DATE '{run}', m.contract_expiration_date) < 365 THEN 1 ELSE 0 END AS DOUBLE)
      AS contract_bonus
  FROM cohort_members m JOIN player_totals t ON m.player_id = t.player_id
  WHERE t.total_minutes / NULLIF(t.distinct_years, 0) >= 450
),
gem_scores AS (
  SELECT player_id, goals_p90, assists_p90, yellows_p90, reds_p90, euro_bonus, ambi_bonus, height_bonus,
    contract_bonus,
    goals_p90 * 5.0::DOUBLE + assists_p90 * 3.0::DOUBLE + ambi_bonus * 2.0::DOUBLE + height_bonus * 1.0::DOUBLE
      + euro_bonus * 1.0::DOUBLE + contract_bonus * 0.5::DOUBLE + yellows_p90 * (-1.0)::DOUBLE
      + reds_p90 * (-5.0)::DOUBLE AS gem_score
  FROM scored
),
report_rows AS (
  SELECT g.player_id, g.goals_p90, g.assists_p90, g.yellows_p90, g.reds_p90, g.euro_bonus, g.ambi_bonus,
    g.height_bonus, g.contract_bonus, g.gem_score, s.market_value_in_eur, s.name, s.sub_position, s.age,
    s.height_in_cm, s.image_url, s.current_club_name, s.url, '{run}' AS date
  FROM gem_scores g JOIN scored s ON g.player_id = s.player_id
)"""
    )


def _clean_sql(source: str) -> str:
    """Reference SQL for export cleaning of report rows."""
    doubles = [*FEATURES, "gem_score", "market_value_in_eur"]
    parts = ["player_id"]
    for c in REPORT_COLUMNS[1:]:
        if c in doubles:
            parts.append(f"CASE WHEN isfinite({c}) THEN {c} ELSE 0.0 END AS {c}")
        elif c in ("age", "height_in_cm"):
            parts.append(f"coalesce({c}, 0) AS {c}")
        else:
            parts.append(f"coalesce({c}, '0') AS {c}")
    return "SELECT " + ", ".join(parts) + f" FROM {source}"


SCORING_SQL = scoring_sql()
DOCUMENTED_SCORING_SQL = scoring_sql("per90", 183)

COHORT_PLAYERS_SQL = "WITH " + SCORING_SQL + " SELECT * FROM cohort_players"
AGE_BANDS_SQL = (
    "WITH " + SCORING_SQL + " SELECT player_id, age, CASE WHEN age <= 18 THEN '16-18' ELSE '19-23' END AS age_band"
    " FROM cohort_players"
)
PLAYING_TIME_SQL = "WITH " + SCORING_SQL + " SELECT * FROM playing_time"
ELIGIBLE_PLAYERS_SQL = "WITH " + SCORING_SQL + " SELECT * FROM eligible_players"
PROFILE_BONUSES_SQL = (
    "WITH "
    + SCORING_SQL
    + """
SELECT c.player_id,
  CAST(CASE WHEN coalesce(t.european_appearances, 0) >= 10 THEN 1 ELSE 0 END AS DOUBLE) AS euro_bonus,
  CAST(CASE WHEN c.foot = 'both' THEN 1 ELSE 0 END AS DOUBLE) AS ambi_bonus,
  CAST(CASE WHEN c.sub_position IS NOT NULL AND c.sub_position NOT IN ('Right Winger', 'Left Winger')
    AND c.height_in_cm > 182 THEN 1 ELSE 0 END AS DOUBLE) AS height_bonus,
  CAST(CASE WHEN datediff('day', DATE '"""
    + STANDARD_RUN_DATE
    + """', c.contract_expiration_date) < 365 THEN 1 ELSE 0 END AS DOUBLE) AS contract_bonus
FROM cohort_players c LEFT JOIN player_totals t ON c.player_id = t.player_id"""
)
FEATURE_TABLE_SQL = (
    "WITH " + SCORING_SQL + " SELECT player_id, " + ", ".join(FEATURES) + " FROM gem_scores"
)
GEM_SCORES_SQL = "WITH " + SCORING_SQL + " SELECT * FROM gem_scores"
GEM_SCORES_DOCUMENTED_SQL = (
    "WITH " + DOCUMENTED_SCORING_SQL + " SELECT player_id, yellows_p90, reds_p90, height_bonus, gem_score FROM gem_scores"
)
SCOUTING_REPORT_SQL = "WITH " + SCORING_SQL + " " + _clean_sql("report_rows")
YOUTH_EXEMPTION_SQL = (
    "WITH "
    + SCORING_SQL
    + """
SELECT coalesce(y.player_id, e.player_id) AS player_id,
  CASE WHEN y.player_id IS NOT NULL AND e.player_id IS NOT NULL THEN 'both'
       WHEN y.player_id IS NOT NULL THEN 'youth' ELSE 'minutes' END AS via
FROM (SELECT player_id FROM cohort_players WHERE age <= 18) y
FULL JOIN (SELECT player_id FROM eligible_players) e ON y.player_id = e.player_id"""
)


def report_sql(as_of: str) -> str:
    """Reference SQL for the cleaned report at one run date."""
    return "WITH " + scoring_sql(as_of=as_of) + " " + _clean_sql("report_rows")


def gem_scores_sql(as_of: str) -> str:
    """Reference SQL for the scores before cleaning at one run date."""
    return "WITH " + scoring_sql(as_of=as_of) + " SELECT * FROM gem_scores"

COHORT_APPEARANCES_SQL = (
    "WITH "
    + SCORING_SQL
    + """
SELECT a.appearance_id, a.player_id, c.age, a.date, CAST(year(a.date) AS INTEGER) AS year, a.competition_id,
  a.minutes_played, a.goals, a.assists
FROM current_appearances a JOIN cohort_players c ON a.player_id = c.player_id"""
)
MATCH_FEATURES_SQL = (
    "WITH "
    + SCORING_SQL
    + """
SELECT a.appearance_id, a.player_id, s.goals_p90, s.assists_p90, s.sub_position, s.foot, s.height_in_cm,
  s.contract_expiration_date, a.competition_id, a.yellow_cards, a.red_cards
FROM current_appearances a JOIN scored s ON a.player_id = s.player_id"""
)
