"""Market values predicted from the season before, each season by what earlier ones taught.

The model is a linear regression on the logarithm of the value. All it needs to
know of a season is a table of sums, so one aggregation over all examples serves
the models of all seasons.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, ScoringConfig
from talentscan.operators.history import season_of
from talentscan.operators.valuations import valuation_points

#: Keeps the regression stable while examples are few.
RIDGE = 1.0


def season_values(raw: DataFrame) -> DataFrame:
    """Each player's last known value in a season, the largest one of that day."""
    points = valuation_points(raw.filter("market_value_in_eur >= 0"))
    latest = F.max(F.struct("valuation_date", "market_value_in_eur")).alias("last")
    return points.groupBy("player_id", season_of(F.col("valuation_date")).alias("season")).agg(latest).select(
        "player_id", "season", F.col("last.market_value_in_eur").alias("market_value_in_eur")
    )


def _number(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("double")


def value_examples(
    profiles: DataFrame, seasons: DataFrame, values: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Attackers with a value in a season and games in the one before: ``actual_log`` and the model's ``inputs``.

    ``seasons`` are season statistics per player, ``values`` those of ``season_values``.
    """
    attackers = profiles.filter((F.col("position") == config.position) & F.col("date_of_birth").isNotNull())
    before = seasons.withColumn("season", F.col("season") + 1)
    joined = values.join(before, ["player_id", "season"]).join(
        attackers.select("player_id", "date_of_birth", "height_in_cm", "foot", "sub_position"), "player_id"
    )
    age = (F.datediff(F.make_date("season", F.lit(7), F.lit(1)), "date_of_birth") / 365.25 - 23) / 5
    full = _number("minutes") / 1000
    nineties = F.greatest(_number("minutes"), F.lit(90.0)) / 90
    inputs = [
        F.lit(1.0), age, age**2, age**3, full, full**2, F.log1p(_number("minutes")), _number("games") / 30,
        F.log1p(_number("goals")), F.log1p(_number("assists")), _number("goals") / nineties, _number("assists") / nineties,
        F.coalesce((F.col("foot") == "both").cast("double"), F.lit(0.0)),
        F.coalesce((F.col("height_in_cm") > config.height_over).cast("double"), F.lit(0.0)),
    ]
    return joined.select(
        "player_id", "season", F.log1p(F.col("market_value_in_eur").cast("double")).alias("actual_log"), F.array(*inputs).alias("inputs")
    )


def _season_models(examples: DataFrame, seasons: Sequence[int]) -> list[tuple[int, float, list[float]]]:
    """For each season with earlier examples: their mean and the weights of the inputs."""
    first = examples.select(F.size("inputs")).first()
    if first is None:
        return []
    terms = [*[F.get("inputs", F.lit(i)) for i in range(first[0])], F.col("actual_log")]
    products = [F.sum(a * b) for i, a in enumerate(terms) for b in terms[i:]]
    sums = {row[0]: np.array(row[1:], float) for row in examples.groupBy("season").agg(*products).collect()}
    models = []
    for season in seasons:
        earlier = [found for known, found in sums.items() if known < season]
        if not earlier:
            continue
        square = np.zeros((len(terms), len(terms)))
        square[np.triu_indices(len(terms))] = np.sum(earlier, axis=0)
        square = square + np.triu(square, 1).T
        penalty = RIDGE * np.eye(len(terms) - 1)
        penalty[0, 0] = 0  # the mean is free
        weights = np.linalg.solve(square[:-1, :-1] + penalty, square[:-1, -1])
        models.append((season, float(square[0, -1] / square[0, 0]), weights.tolist()))
    return models


def predicted_values(examples: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """The examples of ``seasons``, each predicted from examples of earlier seasons only.

    ``baseline_log`` is the mean of those. Seasons without earlier examples are left out.
    """
    spark = examples.sparkSession
    models = spark.createDataFrame(_season_models(examples, seasons), "season int, baseline_log double, weights array<double>")
    product = F.aggregate(F.zip_with("inputs", "weights", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return examples.join(F.broadcast(models), "season").select(  # one row for each season
        "player_id", F.col("season").cast("int").alias("season"), "actual_log", "baseline_log", product.alias("predicted_log")
    )


def _rmse(guess: str) -> Column:
    return F.sqrt(F.avg((F.col(guess) - F.col("actual_log")) ** 2))


def season_errors(predicted: DataFrame) -> DataFrame:
    """The root mean squared error of each season's predictions, beside that of the baseline."""
    return predicted.groupBy("season").agg(
        F.count(F.lit(1)).alias("players"), _rmse("predicted_log").alias("model_rmse"), _rmse("baseline_log").alias("baseline_rmse")
    )
