"""Names are compared only where birth dates allow it, with the answer of comparing all."""

import itertools

from talentscan.operators.identities import SIMILAR_FROM, name_pieces, same_person_profiles, similar_names, with_keys


def test_same_person_profiles_agree_with_comparing_all_pairs(spark):
    # Made-up players: copies, accents, other word order, and birth dates that are equal, different or missing.
    names = ["Ana Belo Cruz", "Aná Belo Cruz", "Cruz Ana Belo", "Ana Belo Crux", "Ana Bela", "Bo", "bo", "", None]
    born = ["2000-01-01", "2000-01-02", None]
    players = [(i, name, day) for i, (name, day) in enumerate(itertools.product(names, born))]
    profiles = spark.createDataFrame(players, "player_id long, name string, born string").selectExpr(
        "player_id", "name", "cast(born as date) as date_of_birth"
    )
    wanted = set()
    for (i, name, day), (j, other, other_day) in itertools.combinations(players, 2):
        one, two = set(name_pieces(name)), set(name_pieces(other))
        if one and two and len(one & two) / len(one | two) >= SIMILAR_FROM and (day == other_day or not (day and other_day)):
            wanted.add((i, j, len(one & two) / len(one | two), bool(day and other_day)))
    found = [tuple(row) for row in same_person_profiles(profiles).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_names_of_different_days_are_not_compared(spark):
    names = with_keys(spark.createDataFrame([(n, name_pieces(n)) for n in ("ana belo", "ana bela")], "name string, pieces array<string>"))
    days = spark.createDataFrame([("ana belo", 1), ("ana bela", 2), ("ana bela", 3)], "name string, day int")
    dated = names.join(days, "name")
    assert {(r.name, r.other, r.day) for r in similar_names(dated, dated, ["day"]).collect()} == {
        ("ana belo", "ana belo", 1), ("ana bela", "ana bela", 2), ("ana bela", "ana bela", 3)
    }
    assert similar_names(names, names).count() == 4
