"""Goal rates that compare across competitions, and values predicted from the season before."""

import numpy as np
import pytest

from talentscan.operators import leagues, trajectories


def _plain_factors(record):
    """Rates and factors by plain scaling in turn, with one made-up player in every competition."""
    players, codes = sorted({r.player_id for r in record}), sorted({r.competition_id for r in record})
    goals, nineties = np.zeros((len(players) + 1, len(codes))), np.zeros((len(players) + 1, len(codes)))
    for r in record:
        at = players.index(r.player_id), codes.index(r.competition_id)
        goals[at], nineties[at] = r.goals, r.nineties
    goals[-1], nineties[-1] = 10, 10
    factors = np.ones(len(codes))
    for _ in range(5000):
        rates = goals.sum(axis=1) / (nineties @ factors)
        factors = goals.sum(axis=0) / (rates @ nineties)
    factors /= np.exp(np.log(factors).mean())
    return dict(zip(codes, factors)), dict(zip(players, goals.sum(axis=1) / (nineties @ factors)))


def test_rates_and_factors_match_plain_scaling(spark):
    # Made-up games: players of known strength in competitions of known ease; one never scores, one code links nobody.
    rng = np.random.default_rng(2)
    games = [
        (p, f"C{c}", int(rng.poisson(p / 40 * (c + 1) / 3)), int(rng.integers(1, 120)))
        for p in range(40) for c in rng.choice(6, 2) for _ in range(12)
    ]
    games += [(99, "LONE", 3, 90), (98, "C1", 0, 90), (97, "C1", None, 90), (96, "C1", 2, 0), (95, "C1", 2, None)]
    current = spark.createDataFrame(games, "player_id long, competition_id string, goals int, minutes_played int")
    record = leagues.scoring_record(current)
    factors = leagues.competition_factors(record)
    expected_factors, expected_rates = _plain_factors(record.collect())
    assert {r.competition_id: r.factor for r in factors.collect()} == pytest.approx(expected_factors, rel=1e-7)
    rates = {r.player_id: r.adjusted_goals_p90 for r in leagues.adjusted_rates(record, factors).collect()}
    assert rates == pytest.approx(expected_rates, rel=1e-7) and rates[98] == 0 and not {95, 96, 97} & set(rates)


def test_no_games_have_no_factors(spark):
    empty = spark.createDataFrame([], "player_id long, competition_id string, goals int, minutes_played int")
    assert leagues.competition_factors(leagues.scoring_record(empty)).collect() == []


def test_later_values_change_no_earlier_prediction(spark):
    # Made-up examples: the second table differs only in values of season 4.
    def predicted(last):
        rows = [(p, s, float(p % 7 + s) if s < 4 else last, [1.0, float(p % 7), float(s)]) for p in range(30) for s in range(1, 6)]
        examples = spark.createDataFrame(rows, "player_id long, season int, actual_log double, inputs array<double>")
        return {(r.player_id, r.season): (r.baseline_log, r.predicted_log) for r in trajectories.predicted_values(examples, [1, 2, 3, 4, 5]).collect()}

    first, second = predicted(1.0), predicted(50.0)
    assert {season for _, season in first} == {2, 3, 4, 5}
    assert all((first[key] == pytest.approx(second[key])) == (key[1] <= 4) for key in first)
