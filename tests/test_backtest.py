"""The backtest against separate runs over only the rows that were known on each date."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentscan.config import FEATURES
from talentscan.operators import backtest, ingest, players
from talentscan.plans import reports, scouting
from talentscan.session import work_dir
from talentscan.sources.tables import read_table, table_path

from .compare import assert_same
from .conftest import tables_dir

DAYS = [dt.date(2018, 7, 1), dt.date(2019, 7, 1), dt.date(2024, 7, 1)]


def _known_on(spark, path, day, condition=None):
    """A folder with the profiles, and only the appearance rows scraped before ``day`` or those that fit the condition."""
    folder = work_dir(spark, "known-then")
    read_table(spark, path, "players").write.parquet(table_path(folder, "players"))
    kept = f"scraped_at < timestamp '{day}'" if condition is None else condition
    read_table(spark, path, "appearances").filter(kept).write.parquet(table_path(folder, "appearances"))
    return folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_known_totals_match_separate_runs(spark, folder):
    path = tables_dir(folder)
    found = backtest.known_totals(ingest.typed_appearances(read_table(spark, path, "appearances")), DAYS).checkpoint()
    for day in DAYS:
        current = scouting.load_current_appearances(spark, _known_on(spark, path, day))
        assert_same(found.filter(F.col("as_of") == F.lit(day)).drop("as_of"), players.player_totals(current).toPandas())


def test_growth_by_score_matches_separate_runs(spark):
    path, expected = tables_dir("sf0.1"), {}
    values = defaultdict(dict)
    for row in read_table(spark, path, "season_valuations").collect():
        if row.market_value_in_eur is not None:
            day = dt.date.fromisoformat(row.date)
            values[row.player_id][day] = max(row.market_value_in_eur, values[row.player_id].get(day, -1))
    for day in DAYS:
        kept = []
        for row in scouting.gem_scores(spark, _known_on(spark, path, day), as_of=day).collect():
            known = values[row.player_id]
            before = max((d for d in known if d <= day), default=None)
            after = max((d for d in known if d <= day + dt.timedelta(days=365)), default=None)
            if row.gem_score is not None and before and after > day and known[before] > 0 and known[after] > 0:
                kept.append((row.gem_score, math.log(known[after] / known[before])))
        for score, growth in kept:
            fifth = 1 + 5 * sum(other < score for other, _ in kept) // len(kept)
            expected.setdefault((day, fifth), []).append((score, growth))
    found = {(r.as_of, r.score_fifth): r for r in reports.score_backtest(spark, path, DAYS).collect()}
    assert expected and set(found) == set(expected)
    for key, rows in expected.items():
        assert found[key].players == len(rows)
        assert found[key].mean_score == pytest.approx(sum(s for s, _ in rows) / len(rows))
        assert found[key].mean_growth == pytest.approx(sum(g for _, g in rows) / len(rows))


def test_weights_solve_the_regression(spark):
    # Made-up players: growth follows two features, and one feature never varies.
    rng = np.random.default_rng(8)
    features = rng.normal(2, [1, 3, 0.2, 1, 1, 1, 0, 5], (300, 8))
    growth = 0.5 * features[:, 0] - 2 * features[:, 2] + rng.normal(0, 0.3, 300) + 7
    kind = ", ".join(f"{c} double" for c in (*FEATURES, "growth"))
    rows = spark.createDataFrame([(*map(float, f), float(g)) for f, g in zip(features, growth)], kind)
    found = {r.feature: r.growth_weight for r in backtest.weights_from_growth(rows).collect()}
    design = np.vstack([np.column_stack([np.ones(300), features]), np.column_stack([np.zeros(8), np.diag(features.std(axis=0))])])
    expected = np.linalg.lstsq(design, np.append(growth, np.zeros(8)), rcond=None)[0][1:]
    assert [found[f] for f in FEATURES] == pytest.approx(np.where(features.std(axis=0) > 1e-9, expected, 0), abs=1e-9)
    assert backtest.weights_from_growth(rows.filter("false")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_match_separate_runs(spark, folder):
    path, days = tables_dir(folder), (dt.date(2026, 3, 2), dt.date(2026, 3, 9))
    found = {(r.as_of, r.player_id): (r.status, r.score_then, r.score_now) for r in reports.report_restatements(spark, path).collect()}
    played = "try_cast(regexp_extract(trim(date), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) as date) < date '%s'"
    for day in days:
        runs = [
            {r.player_id: r.gem_score for r in scouting.gem_scores(spark, _known_on(spark, path, day, condition), as_of=day).collect()}
            for condition in (f"{played % day} and scraped_at < timestamp '{day}'", played % day)
        ]
        expected = {}
        for player in runs[0].keys() | runs[1].keys():
            then, now = (run.get(player) for run in runs)
            if player not in runs[0] or player not in runs[1]:
                expected[day, player] = ("removed" if player in runs[0] else "added", then, now)
            elif (then is None) != (now is None) or (then is not None and abs(then - now) > 1e-9):
                expected[day, player] = ("changed", then, now)
        assert {key: row for key, row in found.items() if key[0] == day} == expected


def test_known_totals_follow_a_correction_that_moves_a_game_to_another_year(spark):
    # Made-up scrapes: the second corrects the date of the first, the third belongs to another player.
    rows = [
        ("1_7", 7, dt.date(2024, 12, 30), dt.datetime(2025, 1, 2), 90),
        ("1_7", 7, dt.date(2025, 1, 1), dt.datetime(2025, 2, 2), 80),
        ("2_7", 7, dt.date(2025, 1, 20), dt.datetime(2025, 1, 21), 10),
        ("3_8", 8, dt.date(2025, 1, 1), dt.datetime(2025, 1, 2), 90),
    ]
    typed = spark.createDataFrame(rows, "appearance_id string, player_id long, date date, scraped_at timestamp, minutes_played int").selectExpr(
        "*", "'GB1' competition_id", "0 goals", "0 assists", "0 yellow_cards", "0 red_cards"
    )
    days = [dt.date(2025, month, 1) for month in (1, 2, 3, 4)]
    found = backtest.known_totals(typed, days, among=spark.createDataFrame([(7,)], "player_id long"))
    got = sorted((r.player_id, r.as_of, r.total_minutes, r.distinct_years, r.appearances) for r in found.collect())
    assert got == [(7, days[1], 100, 2, 2), (7, days[2], 90, 1, 2), (7, days[3], 90, 1, 2)]
