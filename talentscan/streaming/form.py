"""Alerts when an attacker's scoring changes lastingly, while scraped games stream in.

Two running sums per player tell whether goals come twice as often as usual, or
half as often: each game adds what speaks for the change and takes away what
speaks against it. A game counts once no earlier game can arrive any more, so
the alerts don't depend on how the stream was cut into batches.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from talentscan.config import DEFAULT, ScoringConfig
from talentscan.operators import ingest
from talentscan.streaming.jobs import file_stream, progress_dir, run_query

#: Rows scraped this long after their game, or later, don't count.
LATEST_DAYS = 14
#: Games that make up what is usual for a player before changes are looked for.
USUAL_GAMES = 10
#: Evidence at which an alert is given: odds of about 20 to 1.
ALERT_FROM = 3.0

ALERTS = "appearance_id string, player_id long, date date, change string, usual_p90 double"
_DAY_MS = 86_400_000


def _due(date: str) -> int:
    """When a game's rows stop counting, in milliseconds since 1970."""
    return ((dt.date.fromisoformat(date) - dt.date(1970, 1, 1)).days + LATEST_DAYS) * _DAY_MS


def _fresh_memory() -> dict:
    """What is kept for a player: known ids, games that wait, and sums over the games that counted."""
    return {"seen": [], "waiting": [], "games": 0, "minutes": 0, "goals": 0, "rise": 0.0, "drop": 0.0}


def _take(memory: dict, rows: pd.DataFrame) -> None:
    """Notes the earliest version of each game, and lets it wait if it counts."""
    seen = set(memory["seen"])
    # Plain tuples: most players have few rows in a batch, for which pandas takes longer to sort than to hold them.
    columns = (rows[c] for c in ("scraped_at", "appearance_id", "date", "minutes_played", "goals"))
    for scraped_at, appearance, day, minutes, goals in sorted(zip(*columns), key=itemgetter(0)):
        if appearance in seen:
            continue
        seen.add(appearance)
        if pd.notna(day) and pd.notna(goals) and pd.notna(minutes) and minutes > 0:
            date = day.isoformat()[:10]
            if scraped_at.timestamp() * 1000 < _due(date):
                memory["waiting"].append([date, appearance, int(minutes), int(goals)])
    memory["seen"] = sorted(seen)


def _count(memory: dict, reached: int) -> Iterator[tuple[str, str, str, float]]:
    """Counts the games that are complete once the stream has reached a time, in order; gives id, date, change and usual rate of alerts."""
    memory["waiting"].sort()
    while memory["waiting"] and _due(memory["waiting"][0][0]) <= reached:
        date, appearance, minutes, goals = memory["waiting"].pop(0)
        if memory["games"] >= USUAL_GAMES:
            usual = memory["goals"] / memory["minutes"] * 90
            expected, scored = usual * minutes / 90, goals * math.log(2)
            memory["rise"] = max(0.0, memory["rise"] + scored - expected)
            memory["drop"] = max(0.0, memory["drop"] - scored + expected / 2)
            change = next((name for name in ("rise", "drop") if memory[name] >= ALERT_FROM), None)
            if change:
                memory["rise"] = memory["drop"] = 0.0
                yield appearance, date, change, usual
        memory["games"] += 1
        memory["minutes"] += minutes
        memory["goals"] += goals


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    memory = json.loads(state.get[0]) if state.exists else _fresh_memory()
    watermark = state.getCurrentWatermarkMs()
    if not state.hasTimedOut:
        _take(memory, pd.concat(list(batches)))
    found = [(appearance, key[0], dt.date.fromisoformat(date), change, usual) for appearance, date, change, usual in _count(memory, watermark + 1)]
    state.update((json.dumps(memory),))
    if memory["waiting"]:  # woken up as soon as the stream has reached the end of the first game's time
        state.setTimeoutTimestamp(max(_due(memory["waiting"][0][0]) - 2, watermark + 1))
    if found:
        yield pd.DataFrame(found, columns=["appearance_id", "player_id", "date", "change", "usual_p90"])


def form_change_alerts(
    spark: SparkSession,
    landing: str,
    profiles: DataFrame,
    table: str,
    available_now: bool = True,
    schema: StructType | None = None,
    config: ScoringConfig = DEFAULT,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Appends an alert to ``table``, exactly once, for each game that shows a lasting change of an attacker's scoring.

    Appearance rows arrive in the order in which they were scraped. A player's
    sums and known games live in the state store and survive restarts; they grow
    with the player's career only.
    """
    attackers = profiles.filter((F.col("position") == config.position) & F.col("date_of_birth").isNotNull()).select("player_id")
    typed = ingest.typed_appearances(file_stream(spark, landing, schema, files_per_batch))
    games = typed.select("appearance_id", "player_id", "date", "minutes_played", "goals", "scraped_at")
    # A millisecond of delay, so that rows scraped at the same time in the next batch are not taken as late.
    games = games.withWatermark("scraped_at", "1 millisecond").join(attackers, "player_id")
    alerts = games.groupBy("player_id").applyInPandasWithState(
        _watch, ALERTS, "memory string", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", progress_dir(table)).outputMode("append")
    return run_query(writer.option("path", table), available_now)
