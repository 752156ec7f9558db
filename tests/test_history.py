"""Rolling form across sparse years, checked against a direct computation."""

import datetime as dt

import pandas as pd

from talentscan.operators.history import rolling_form


def test_rolling_form_reaches_back_across_sparse_years(spark):
    # Made-up games: one a year for three years, then a busy year; same-day games; NULL counters.
    games = [
        ("a1", 7, dt.date(2019, 5, 1), 90, 1),
        ("a2", 7, dt.date(2020, 5, 1), None, 0),
        ("a3", 7, dt.date(2021, 5, 1), 45, None),
        ("a4", 7, dt.date(2022, 1, 1), 0, 0),
        ("a5", 7, dt.date(2022, 1, 1), 90, 2),
        ("a6", 7, dt.date(2022, 3, 1), 30, 1),
        ("a7", 7, dt.date(2022, 9, 1), 60, 0),
        ("b1", 8, dt.date(2022, 9, 1), 0, None),
        ("b2", 8, None, 90, 1),
    ]
    df = spark.createDataFrame(
        games, "appearance_id string, player_id long, date date, minutes_played int, goals int"
    )
    got = {r.appearance_id: r for r in rolling_form(df).collect()}
    frame = pd.DataFrame(games, columns=["appearance_id", "player_id", "date", "minutes", "goals"]).dropna(
        subset=["date"]
    )
    frame = frame.sort_values(["player_id", "date", "appearance_id"])
    assert set(got) == set(frame.appearance_id)
    for pid, part in frame.groupby("player_id"):
        rows = part.to_dict("records")
        for i, row in enumerate(rows):
            window = rows[max(0, i - 4) : i + 1]
            minutes = sum(r["minutes"] for r in window if pd.notna(r["minutes"]))
            goals = sum(r["goals"] for r in window if pd.notna(r["goals"]))
            r = got[row["appearance_id"]]
            assert r.window_games == len(window)
            assert r.window_minutes == minutes and r.window_goals == goals
            assert r.form_p90 == (None if minutes == 0 else goals / minutes * 90)


def test_rolling_form_sorts_the_games_once(spark):
    games = spark.createDataFrame([], "appearance_id string, player_id long, date date, minutes_played int, goals int")
    plan = rolling_form(games)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "Join" not in plan
