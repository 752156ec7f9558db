"""Scouting analytics on Spark.

Finds young attackers who perform well for their market value. Raw player
profiles and scraped appearance rows are typed leniently, reduced to their
current versions, aggregated once per player, scored with a configurable
weighted formula and published as a dated report. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

from talentscan.config import DOCUMENTED, ScoringConfig, Weights

__all__ = ["DOCUMENTED", "ScoringConfig", "Weights"]
