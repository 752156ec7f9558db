"""A small hand-built squad pinning every boundary of the scouting rules (run date 2024-10-01)."""

import datetime as dt
import math

import pytest

from talentscan.config import DOCUMENTED, ScoringConfig
from talentscan.operators import ingest, scoring, views

AS_OF = "2024-10-01"

# Made-up players: id, birth date, position, sub-position, foot, height, contract end, market value.
PLAYERS = [
    (1, "2003-05-10 00:00:00", "Attack", "Centre-Forward", "both", "183", "2025-06-30 00:00:00", "1000000"),
    (2, "2002-01-15", "Attack", "Left Winger", "left", "190", "2025-10-01 00:00:00", "25000000"),
    (3, "2008-10-01", "Attack", "Centre-Forward", "right", "182", "2025-09-30 00:00:00", "0"),
    (4, "2000-10-02", "Attack", None, None, "190", "2020-06-30 00:00:00", None),
    (5, "2000-10-01", "Attack", "Centre-Forward", "right", "180", None, "500000"),
    (6, "2008-10-02", "Attack", "Centre-Forward", "right", "180", None, "500000"),
    (7, "2003-01-01", "Midfield", "Central Midfield", "right", "180", None, "500000"),
    (8, "2007-03-01", "Attack", "Right Winger", "right", "175", None, "100000"),
    (9, "2003-01-01", "Attack", "Right Winger", "right", "175", None, "100000"),
    (10, "2003-01-01", "Attack", "Second Striker", "both", "175", None, "300000"),
    (11, "2003-01-01", "Attack", "Right Winger", "right", None, None, "200000"),
    (12, "2006-06-01", "Attack", "Centre-Forward", "right", "180", None, "50000"),
    (13, None, "Attack", "Centre-Forward", "right", "180", None, "50000"),
    (14, "2004-01-01", "Attack", "Centre-Forward", "right", "170", "2025-01-31 00:00:00", "750000"),
]

# Made-up games: repeat count, player, date, competition, goals, assists, minutes, yellows, reds.
GAMES = [
    (10, 1, "2024-03-01", "CL", 1, 0, 90, 1, 0),
    (9, 2, "2024-03-01", "EL", 0, 1, 90, 0, 0),
    (1, 2, "2021-03-01", "GB1", 2, 0, 90, 0, 0),
    (5, 3, "2024-03-01", "GB1", 1, 0, 90, 0, 0),
    (5, 4, "2024-03-01", "GB1", 0, 0, 90, None, 0),
    (1, 4, "2024-04-01", "GB1", 0, 0, 90, 1, 0),
    (5, 5, "2024-03-01", "GB1", 1, 0, 90, 0, 0),
    (5, 6, "2024-03-01", "GB1", 1, 0, 90, 0, 0),
    (5, 7, "2024-03-01", "GB1", 1, 0, 90, 0, 0),
    (4, 8, "2024-03-01", "GB1", 1, 0, 90, 0, 0),
    (1, 8, "2024-04-01", "GB1", 1, 0, 89, 0, 0),
    (5, 9, "2023-12-30", "GB1", 1, 0, 90, 0, 0),
    (4, 9, "2024-01-02", "GB1", 1, 0, 90, 0, 0),
    (5, 10, "2024-03-01", "GB1", None, 1, 90, 0, 0),
    (4, 11, "2024-03-01", "GB1", 0, 0, 90, 0, 0),
    (1, 11, None, "GB1", 0, 0, 90, 0, 1),
    (5, 13, "2024-03-01", "GB1", 1, 0, 90, 0, 0),
    (5, 14, "2024-03-01", "GB1", 1, 0, 90, 0, 0),
    (1, 99, "2024-03-01", "CL", 1, 0, 0, 0, 0),
]

PLAYER_SCHEMA = (
    "player_id bigint, name string, date_of_birth string, position string, sub_position string, foot string, "
    "height_in_cm string, contract_expiration_date string, market_value_in_eur string, "
    "highest_market_value_in_eur string, current_club_id bigint, current_club_name string, "
    "country_of_citizenship string, image_url string, url string"
)
APPEARANCE_SCHEMA = (
    "appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, date string, "
    "player_name string, competition_id string, goals int, assists int, minutes_played int, yellow_cards int, "
    "red_cards int, scraped_at timestamp"
)

# Expected features and scores before export cleaning.
EXPECTED = {
    1: (1, 0, 0.1, 0, 1, 1, 1, 1, 9.4),
    2: (0.2, 0.9, 0, 0, 0, 0, 0, 0, 3.7),
    3: (1, 0, 0, 0, 0, 0, 0, 1, 5.5),
    4: (0, 0, 1 / 6, 0, 0, 0, 0, 1, 1 / 3),
    10: (None, 1, 0, 0, 0, 1, 0, 0, None),
    11: (0, 0, 0, 0.04, 0, 0, 0, 0, -0.2),
    14: (1, 0, 0, 0, 0, 0, 0, 1, 5.5),
}
DOCUMENTED_SCORES = {1: 7.5, 2: 3.7, 3: 5.5, 4: 1 / 3, 10: None, 11: -1.0, 14: 5.5}


@pytest.fixture(scope="module")
def squad(spark):
    players = spark.createDataFrame(
        [
            (pid, f"P{pid}", born, pos, sub, foot, h, contract, value, None, 1, None if pid == 4 else "Club",
             "Land", f"img/{pid}", f"p/{pid}")
            for pid, born, pos, sub, foot, h, contract, value in PLAYERS
        ],
        PLAYER_SCHEMA,
    )
    rows, game = [], 0
    scraped = dt.datetime(2024, 9, 30, 12, 0)
    for n, pid, date, comp, goals, assists, minutes, yellows, reds in GAMES:
        for _ in range(n):
            game += 1
            rows.append((f"{game}_{pid}", game, pid, 1, date, f"P{pid}", comp, goals, assists, minutes, yellows,
                         reds, scraped))
    appearances = spark.createDataFrame(rows, APPEARANCE_SCHEMA)
    profiles = ingest.player_profiles(ingest.typed_players(players))
    current = ingest.current_appearances(ingest.typed_appearances(appearances))
    return profiles, current


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _scored(squad, config=ScoringConfig()):
    profiles, current = squad
    cohort = scoring.cohort_members(profiles, AS_OF, config)
    return scoring.scored_players(cohort, current, AS_OF, config)


def test_cohort_and_youth_band(squad):
    profiles, _ = squad
    cohort = scoring.cohort_players(profiles, AS_OF)
    assert sorted(r.player_id for r in cohort.collect()) == [1, 2, 3, 4, 8, 9, 10, 11, 12, 14]
    bands = {r.player_id: r.age_band for r in scoring.age_bands(cohort).collect()}
    assert sorted(p for p, b in bands.items() if b == "16-18") == [3, 8, 12]


def test_features_and_scores(squad):
    got = {r.player_id: r for r in scoring.gem_scores(_scored(squad)).collect()}
    assert sorted(got) == sorted(EXPECTED)
    names = ["goals_p90", "assists_p90", "yellows_p90", "reds_p90", "euro_bonus", "ambi_bonus", "height_bonus",
             "contract_bonus", "gem_score"]
    for pid, values in EXPECTED.items():
        for name, want in zip(names, values):
            assert _close(got[pid][name], want), (pid, name, got[pid][name], want)


def test_documented_formula(squad):
    got = {r.player_id: r.gem_score for r in scoring.gem_scores(_scored(squad, DOCUMENTED)).collect()}
    for pid, want in DOCUMENTED_SCORES.items():
        assert _close(got[pid], want), (pid, got[pid], want)


def test_youth_exemption(squad):
    profiles, current = squad
    cohort = scoring.cohort_players(profiles, AS_OF)
    via = {r.player_id: r.via for r in scoring.youth_exemption(cohort, current).collect()}
    assert sorted(via) == [1, 2, 3, 4, 8, 10, 11, 12, 14]
    assert via[3] == "both" and via[8] == "youth" and via[12] == "youth" and via[1] == "minutes"


def test_top_five_breaks_ties_by_smaller_id(squad):
    top = views.top_gems(_scored(squad), 5).collect()
    assert [r.player_id for r in top] == [1, 3, 14, 2, 4]
    assert [r.score_rank for r in top] == [1, 2, 3, 4, 5]


def test_export_cleaning(squad):
    rows = {r.player_id: r for r in scoring.scouting_report(_scored(squad), AS_OF).collect()}
    assert rows[10].gem_score == 0.0 and rows[10].goals_p90 == 0.0
    assert rows[4].market_value_in_eur == 0.0 and rows[4].current_club_name == "0" and rows[4].sub_position == "0"
    assert rows[11].height_in_cm == 0
    assert all(r.date == AS_OF for r in rows.values())


def test_raising_min_minutes_never_adds_a_player(squad):
    profiles, current = squad
    cohort = scoring.cohort_players(profiles, AS_OF)
    previous = None
    for minutes in (0, 300, 450, 451, 900, 5000):
        ids = {r.player_id for r in scoring.eligible_players(cohort, current, ScoringConfig(min_minutes=minutes)).collect()}
        if previous is not None:
            assert ids <= previous
        previous = ids
    assert previous == set()


def test_zero_weights_give_zero_scores(squad):
    zero = ScoringConfig().with_weights(**{f: 0.0 for f in EXPECTED_NAMES})
    scores = [r.gem_score for r in scoring.gem_scores(_scored(squad, zero)).collect()]
    assert all(s is None or s == 0.0 for s in scores)


EXPECTED_NAMES = ["goals_p90", "assists_p90", "ambi_bonus", "height_bonus", "euro_bonus", "contract_bonus",
                  "yellows_p90", "reds_p90"]


def test_chained_per_game_path_equals_the_fused_plan(spark):
    from talentscan.config import FEATURES
    from talentscan.operators import players
    from talentscan.plans import scouting

    from .conftest import tables_dir

    path = tables_dir("odd")
    scored = scouting.scored(spark, path)
    current = scouting.load_current_appearances(spark, path)
    matches = scoring.match_features(scored, current)
    totals = players.player_totals(current)
    chained = scoring.collapse_features(scoring.per_game_features(matches, totals, scouting.STANDARD_RUN_DATE))
    fused = {r.player_id: r for r in scoring.feature_table(scored).collect()}
    got = {r.player_id: r for r in chained.collect()}
    assert set(got) == set(fused)
    for pid, row in fused.items():
        for name in FEATURES:
            assert _close(got[pid][name], row[name]) or math.isclose(got[pid][name], row[name], rel_tol=1e-12)


def test_row_order_and_partitioning_do_not_matter(spark):
    from pyspark.sql import functions as F

    from talentscan.sources.tables import read_table

    from .conftest import tables_dir

    path = tables_dir("odd")

    def scores(players, appearances):
        profiles = ingest.player_profiles(ingest.typed_players(players))
        current = ingest.current_appearances(ingest.typed_appearances(appearances))
        cohort = scoring.cohort_members(profiles, "2026-12-31")
        rows = scoring.gem_scores(scoring.scored_players(cohort, current, "2026-12-31")).collect()
        return sorted((r.player_id, r.gem_score) for r in rows)

    players, appearances = read_table(spark, path, "players"), read_table(spark, path, "appearances")
    base = scores(players, appearances)
    shuffled = scores(
        players.repartition(5).orderBy(F.rand(3)),
        appearances.repartition(11, "competition_id").sortWithinPartitions(F.col("scraped_at").desc()),
    )
    assert base == shuffled and len(base) > 0
