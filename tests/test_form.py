"""Form alerts from a stream that stops and restarts, against a plain run over all games at once."""

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from talentscan.operators import ingest
from talentscan.plans.scouting import load_profiles
from talentscan.session import work_dir
from talentscan.sources.tables import read_table
from talentscan.streaming.form import _watch, form_change_alerts

from .conftest import tables_dir


def _plain_alerts(rows, attackers):
    earliest = {}
    for r in sorted(rows, key=lambda r: r.scraped_at):
        earliest.setdefault(r.appearance_id, r)
    end, careers, found = max(r.scraped_at for r in rows), {}, {}
    for r in earliest.values():
        if r.player_id in attackers and r.date and r.minutes_played and r.goals is not None:
            limit = dt.datetime.combine(r.date, dt.time()) + dt.timedelta(days=14)
            if r.scraped_at < limit <= end:
                careers.setdefault(r.player_id, []).append((r.date, r.appearance_id, r.minutes_played, r.goals))
    for player, games in careers.items():
        rise = drop = 0.0
        games.sort()
        for i, (date, appearance, minutes, goals) in enumerate(games[10:], 10):
            usual = sum(g[3] for g in games[:i]) / sum(g[2] for g in games[:i]) * 90
            expected = usual * minutes / 90
            rise, drop = max(0.0, rise + goals * math.log(2) - expected), max(0.0, drop - goals * math.log(2) + expected / 2)
            if rise >= 3 or drop >= 3:
                found[appearance] = (player, date, "rise" if rise >= 3 else "drop", usual)
                rise = drop = 0.0
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_a_plain_run(spark, folder):
    path = tables_dir(folder)
    landing, table, profiles = work_dir(spark, "form-landing"), work_dir(spark, "form-alerts"), load_profiles(spark, path)
    rows = read_table(spark, path, "appearances")
    for first, last in ((2000, 2016), (2016, 2021), (2021, 2100)):
        year = F.year("scraped_at")
        rows.filter((year >= first) & (year < last)).coalesce(1).write.mode("append").parquet(landing)
        if first != 2016:  # stops after the first part, then goes on with two more
            form_change_alerts(spark, landing, profiles, table)
    attackers = {r.player_id for r in profiles.filter("position = 'Attack' and date_of_birth is not null").collect()}
    expected = _plain_alerts(ingest.typed_appearances(rows).collect(), attackers)
    found = spark.read.parquet(table).collect()
    assert len(found) == len(expected) > 0
    assert {r.appearance_id: (r.player_id, r.date, r.change) for r in found} == {key: row[:3] for key, row in expected.items()}
    assert {r.appearance_id: r.usual_p90 for r in found} == pytest.approx({key: row[3] for key, row in expected.items()})


class _NewPlayer:
    """The state of a player who has not been seen yet."""

    exists = hasTimedOut = False
    kept = None

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, when):
        pass

    def update(self, kept):
        self.kept = kept


def test_players_without_alerts_send_no_rows_back():
    # A made-up game, scraped twice: the earlier version counts.
    day, scraped = dt.date(2024, 1, 1), pd.Timestamp(2024, 1, 2)
    rows = [("1_7", day, 90, 3.0, scraped + pd.Timedelta(days=1)), ("1_7", day, 90, 1.0, scraped)]
    state = _NewPlayer()
    batch = pd.DataFrame(rows, columns=["appearance_id", "date", "minutes_played", "goals", "scraped_at"])
    assert list(_watch((7,), iter([batch]), state)) == []
    assert json.loads(state.kept[0])["waiting"] == [["2024-01-01", "1_7", 90, 1]]
