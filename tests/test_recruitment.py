"""Recruitment answers on small made-up players and clubs, and against SQL on the stored tables."""

import pytest

from talentscan.operators import recruitment as operators
from talentscan.plans import recruitment

from .compare import assert_same
from .conftest import duck, tables_dir

CASES = {
    "cheaper_replacements": (recruitment.cheaper_replacements, operators.CHEAPER_REPLACEMENTS_SQL),
    "club_pipeline_strength": (recruitment.club_pipeline_strength, operators.CLUB_PIPELINE_STRENGTH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = tables_dir(folder)
    assert_same(job(spark, path), duck(path).sql(sql).df())


def test_replacement_is_cheaper_and_no_worse(spark):
    # Made-up players: two equally good cheap ones, one of another sub-position, one without a value.
    rows = [(1, "A", 5.0, 90.0), (2, "A", 5.0, 40.0), (3, "A", 5.0, 40.0), (4, "A", 6.0, 95.0), (5, "B", 9.0, 1.0), (6, "A", 9.0, None)]
    players = spark.createDataFrame(rows, "player_id long, sub_position string, gem_score double, market_value_in_eur double")
    found = {r.player_id: (r.replacement_id, r.replacement_value) for r in operators.cheaper_replacements(players).collect()}
    assert found == {1: (2, 40.0), 2: (None, None), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_club_strength_shares_scores_by_minutes(spark):
    # Made-up games: player 1 split over two clubs, player 2 without a score, club 8 not in the list of clubs.
    scores = spark.createDataFrame([(1, 4.0), (2, None)], "player_id long, gem_score double")
    games = spark.createDataFrame(
        [(1, 7, 60), (1, 7, None), (1, 8, 20), (1, 9, 0), (2, 7, 90)], "player_id long, player_club_id long, minutes_played int"
    )
    clubs = spark.createDataFrame([(7, "Seven"), (9, "Nine")], "club_id long, name string")
    found = operators.club_pipeline_strength(scores, games, clubs).collect()
    assert sorted(map(tuple, found)) == [(7, "Seven", 1, 3.0, 1), (8, None, 1, 1.0, 2)]
