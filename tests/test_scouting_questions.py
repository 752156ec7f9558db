"""Trade-offs, steadied scores, career lengths, repeated people and influence, each against a plain version."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from talentscan.operators import careers, identities, network, steadying, tradeoffs
from talentscan.plans import events, recruitment

from .compare import assert_same
from .conftest import duck, tables_dir

CASES = {
    "best_tradeoffs": (recruitment.best_tradeoffs, tradeoffs.BEST_TRADEOFFS_SQL),
    "steadied_scores": (recruitment.steadied_scores, steadying.STEADIED_SCORES_SQL),
    "career_survival": (recruitment.career_survival, careers.CAREER_SURVIVAL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = tables_dir(folder)
    assert_same(job(spark, path), duck(path).sql(sql).df(), digits=8)


def test_unbeaten_players_match_all_pairs(spark):
    # Made-up offers with many ties, some equal in all three, and two without a score or a value.
    rng = random.Random(1)
    offers = [(i, float(rng.randrange(12)), float(rng.randrange(12)), rng.randrange(16, 20)) for i in range(400)]
    rows = spark.createDataFrame([*offers, (900, None, 1.0, 16), (901, 99.0, None, 16)], "player_id long, gem_score double, market_value_in_eur double, age long")

    def beats(a, b):
        return a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3] and a[1:] != b[1:]

    expected = {b[0] for b in offers if not any(beats(a, b) for a in offers)}
    assert {r.player_id for r in tradeoffs.best_tradeoffs(rows).collect()} == expected
    assert tradeoffs.best_tradeoffs(rows.filter("false")).collect() == []


def test_similar_people_match_all_pairs(spark):
    # Made-up names: accents, case, word order and spacing vary; some have no words.
    rng = random.Random(4)
    first, last = ["José", "jose", "Anna", "Änna", "Li", "Bo"], ["Silva", "SILVA", "da Silva", "Sylva", "Øster", "Oster Lund", "Wei"]
    days = [None, dt.date(2000, 1, 1), dt.date(2000, 1, 2)]
    people = [(i, "  ".join(rng.sample([rng.choice(first), rng.choice(last)], 2)), rng.choice(days)) for i in range(150)]
    people += [(200, None, days[1]), (201, "  ", days[1]), (202, "José Silva", days[1]), (203, "silva josé", days[1])]
    expected = {}
    for (a, name_a, born_a), (b, name_b, born_b) in itertools.combinations(people, 2):
        one, two = set(identities.name_pieces(name_a)), set(identities.name_pieces(name_b))
        if one and two and len(one & two) / len(one | two) >= 0.6 and (born_a == born_b or not (born_a and born_b)):
            expected[a, b] = len(one & two) / len(one | two), bool(born_a and born_b)
    profiles = spark.createDataFrame(people, "player_id long, name string, date_of_birth date")
    found = identities.same_person_profiles(profiles).collect()
    assert len(found) == len(expected)
    assert {(r.player_id_a, r.player_id_b): (r.similarity, r.same_birth_date) for r in found} == expected
    assert expected[202, 203] == (1.0, True)


def _solved(pairs):
    """The influence of all players by solving the equations at once."""
    names = sorted({p for a, s, _ in pairs for p in (a, s)})
    at = {p: i for i, p in enumerate(names)}
    handed = np.zeros((len(names), len(names)))
    for a, s, goals in pairs:
        handed[at[a], at[s]] += goals
    scored = handed.sum(axis=0)
    handed = np.where(scored > 0, handed / np.where(scored > 0, scored, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * handed, np.full(len(names), 0.15 / len(names)))))


def test_influence_matches_the_solved_equations(spark):
    pairs = [(r.assist_player_id, r.scorer_player_id, r.goals) for r in events.assist_pairs(spark, tables_dir("sf0.01")).collect()]
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    found = recruitment.assist_network_influence(spark, tables_dir("sf0.01")).collect()
    assert {r.player_id: r.influence for r in found} == pytest.approx(_solved(pairs), rel=1e-6)
    assert sum(r.goals_set_up for r in found) == sum(goals for *_, goals in pairs)


def test_influence_in_circles(spark):
    pairs = [(1, 2, 3), (2, 1, 1), (3, 1, 1), (2, 3, 5), (4, 4, 9), (5, 3, 2)]  # made up: three players who set up each other
    rows = spark.createDataFrame(pairs, "assist_player_id long, scorer_player_id long, goals long")
    found = {r.player_id: r.influence for r in network.assist_network_influence(rows).collect()}
    assert found == pytest.approx(_solved([p for p in pairs if p[0] != p[1]]), rel=1e-6)
    assert network.assist_network_influence(rows.filter("false")).collect() == []
