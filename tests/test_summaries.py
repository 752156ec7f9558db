"""Quantiles from stored summaries stay within their error, for every span of run dates."""

import datetime as dt
import random

from talentscan.operators import summaries
from talentscan.plans import reports
from talentscan.session import work_dir

from .conftest import tables_dir


def _check(found, scores):
    """Every span's answer against all its scores; ``scores`` maps run dates, in order, to lists."""
    days, expected = list(scores), set()
    for i, first in enumerate(days):
        for last in days[i:]:
            if any(scores[day] for day in days[i : days.index(last) + 1]):
                expected.add((first, last))
    assert {(r.first_date, r.last_date) for r in found} == expected and len(found) == len(expected)
    for row in found:
        inside = [x for day in days if row.first_date <= day <= row.last_date for x in scores[day]]
        assert row.scores == len(inside) and row.p10 <= row.p50 <= row.p90
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert sum(x <= value for x in inside) >= (q - 0.01) * len(inside)
            assert sum(x >= value for x in inside) >= (1 - q - 0.01) * len(inside)


def test_quantiles_of_uneven_run_dates(spark):
    # Made-up scores: dates of very different sizes, one without scores, and many ties.
    rng, store = random.Random(3), work_dir(spark, "summaries-test")
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=7 * i) for i in range(6)]
    scores = dict(zip(days, ([rng.gauss(i, 2) if i % 2 else float(rng.randrange(4)) for _ in range(n)] for i, n in enumerate((1, 3000, 0, 129, 257, 40)))))

    def stored(values):
        rows = [(day, i, x) for day, found in values.items() for i, x in enumerate([*found, None])]
        summary = summaries.score_summaries(spark.createDataFrame(rows, "as_of date, player_id long, gem_score double"))
        assert summary.groupBy("as_of").count().agg({"count": "max"}).first()[0] <= summaries.PARTS
        summaries.store_summaries(summary, store, list(values))

    stored(scores)
    _check(summaries.quantiles_over_spans(spark, store, days).collect(), scores)
    changes = {days[1]: [5.0] * 10, days[3]: []}  # a rerun replaces only its own dates
    stored(changes)
    _check(summaries.quantiles_over_spans(spark, store, days).collect(), scores | changes)


def test_quantiles_of_weekly_reports(spark):
    path, scores = tables_dir("sf0.1"), {}
    first, last = dt.date(2026, 1, 5), dt.date(2026, 3, 2)
    for row in reports.report_backfill(spark, path, first, last).collect():
        scores.setdefault(row.as_of, []).extend([] if row.gem_score is None else [row.gem_score])
    _check(reports.score_quantiles_over_spans(spark, path, first, last).collect(), dict(sorted(scores.items())))
