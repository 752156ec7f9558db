"""Influence in the network of assists: who sets up goals for players who themselves set up many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.session import checkpoint_root

#: Share of a player's influence that passes on to those who set up the player's goals.
PASSED_ON = 0.85
#: Influence still under way when the search stops, relative to every player's own.
TOLERANCE = 1e-8
STEPS_A_WRITE = 6


def assist_network_influence(pairs: DataFrame) -> DataFrame:
    """Each player's ``influence``, which adds up to 1, and ``goals_set_up``.

    ``pairs`` holds ``goals`` for each ``assist_player_id`` and
    ``scorer_player_id``. Players hand their influence to those who set up their
    goals, by the number of goals; those without such goals hand it to everybody.

    What everybody gets in equal parts only scales the result. So each player
    starts with one unit, units travel along the network until nearly nothing
    moves, and all that passed through a player is divided by the total. A round
    is one join and one aggregation. A scorer's assistants are team-mates, so
    there are few of them.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.filter("assist_player_id <> scorer_player_id").checkpoint()
    helped = pairs.groupBy("scorer_player_id").agg(
        F.sum("goals").alias("scored"), F.collect_list(F.struct(F.col("assist_player_id").alias("player_id"), "goals")).alias("helpers")
    )
    helpers = helped.select(
        F.col("scorer_player_id").alias("player_id"),
        F.transform("helpers", lambda h: F.struct(h["player_id"].alias("player_id"), (PASSED_ON * h["goals"] / F.col("scored")).alias("share"))).alias("helpers"),
    ).checkpoint()
    zero = F.lit(0.0)
    named = pairs.select(F.col("assist_player_id").alias("player_id"), "goals").union(pairs.select("scorer_player_id", F.lit(0)))
    players = named.groupBy("player_id").agg(F.sum("goals").cast("long").alias("goals_set_up")).checkpoint()

    state = players.select("player_id", F.lit(1.0).alias("held"), F.lit(1.0).alias("moving"))
    while True:
        for _ in range(STEPS_A_WRITE):
            stays = F.array(F.struct("player_id", "held", zero.alias("moving")))
            moves = F.transform("helpers", lambda h: F.struct(h["player_id"].alias("player_id"), zero.alias("held"), (F.col("moving") * h["share"]).alias("moving")))
            parts = state.join(helpers, "player_id", "left").select(F.explode(F.when(F.col("helpers").isNull(), stays).otherwise(F.concat(stays, moves))).alias("part"))
            state = parts.groupBy("part.player_id").agg((F.sum("part.held") + F.sum("part.moving")).alias("held"), F.sum("part.moving").alias("moving"))
        state = state.checkpoint()
        total, moving = state.agg(F.sum("held"), F.max("moving")).first()
        if moving is None or moving <= TOLERANCE:
            break
    return players.join(state, "player_id").select("player_id", "goals_set_up", (F.col("held") / F.lit(total)).alias("influence"))
