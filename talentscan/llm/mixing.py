"""A training mix that draws overlapping sources down, or repeats them up, to target weights."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscan.llm.running import with_running_totals
from talentscan.session import checkpoint_root

#: Patterns of source membership that are routed on the driver; they are few, however many documents there are.
MAX_PATTERNS = 20_000


def capped_shares(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    shares: dict = {}
    open_keys = list(sizes)
    while open_keys:
        left = total - sum(shares.values())
        weight = sum(weights[k] for k in open_keys)
        full = [k for k in open_keys if left * weights[k] / weight > most * sizes[k]]
        if not full:
            return shares | {k: left * weights[k] / weight for k in open_keys}
        shares |= {k: float(most * sizes[k]) for k in full}
        open_keys = [k for k in open_keys if k not in shares]
    return shares


def linked_patterns(patterns) -> list[list[tuple]]:
    """The patterns in groups that share no source, so that each group can be routed alone."""
    group_of: dict = {}
    for pattern in patterns:
        joined = [pattern]
        for other in {id(group_of[s]): group_of[s] for s in pattern if s in group_of}.values():
            joined += other
        for source in {s for member in joined for s in member}:
            group_of[source] = joined
    return list({id(group): group for group in group_of.values()}.values())


def route(capacities: Mapping[tuple, int], quotas: Mapping, copies: int) -> dict[tuple, dict]:
    """Words that each membership pattern gives to each source, as a flow of least repetition cost.

    A pattern can give its words up to ``copies`` times. The n-th copy costs
    n - 1 a word, so costs are convex and nothing is repeated while fresh words
    can still reach a quota. Shortest augmenting paths fill the quotas.
    """
    arcs: list[list] = []  # target node, free capacity, cost; arc i ^ 1 runs back
    leaving = defaultdict(list)

    def arc(start, end, capacity: float, cost: int) -> int:
        for a, b, free, price in ((start, end, capacity, cost), (end, start, 0.0, -cost)):
            leaving[a].append(len(arcs))
            arcs.append([b, free, price])
        return len(arcs) - 2

    uses = {}
    for pattern, capacity in capacities.items():
        for copy in range(copies):
            arc("all", ("pattern", pattern), float(capacity), copy)
        for source in set(pattern):
            uses[pattern, source] = arc(("pattern", pattern), ("source", source), math.inf, 0)
    for source, quota in quotas.items():
        arc(("source", source), "mix", float(quota), 0)

    while True:
        cost, came = {"all": 0}, {}
        queue, waiting = deque(["all"]), {"all"}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for i in leaving[node]:
                end, free, price = arcs[i]
                if free > 1e-6 and cost[node] + price < cost.get(end, math.inf):
                    cost[end], came[end] = cost[node] + price, i
                    if end not in waiting:
                        queue.append(end)
                        waiting.add(end)
        if "mix" not in came:
            break
        path, node = [], "mix"
        while node != "all":
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    given: dict[tuple, dict] = {pattern: {} for pattern in capacities}
    for (pattern, source), i in uses.items():
        given[pattern][source] = arcs[i ^ 1][1]
    return given


def draw(
    documents: DataFrame, sources: Column, size: Column, key: Sequence[Column], quotas, copies: int = 2, seed: int = 0
) -> DataFrame:
    """Adds ``copies``, how often the mix takes each document.

    ``sources`` is the array of sources a document belongs to, ``size`` its
    length in words, and ``key`` tells documents apart. ``quotas`` gets the words
    of every membership pattern and returns the words wanted of each source.

    Documents are totalled by pattern, the flow decides how many words each
    pattern gives, and every document of a pattern is taken the whole number of
    times that fits. The rest comes from a seeded order of its documents: first
    from those above the mean size, then from the smaller ones, which make up
    what the larger ones missed. Only the last document's hash of each order is
    kept, so documents are matched against a small table and never moved. Rows
    with equal keys are taken alike.
    """
    marked = documents.select(
        F.struct(*documents.columns).alias("row_"),
        F.array_sort(F.array_distinct(sources)).alias("pattern_"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("words_"),
        F.xxhash64(F.lit(seed), *key).alias("draw_"),
    )
    checkpoint_root(documents.sparkSession)
    narrow = marked.select("pattern_", "words_", "draw_").checkpoint()  # so that words are counted once
    totals = narrow.groupBy("pattern_").agg(F.sum("words_").alias("total_"), F.avg("words_").alias("mean_"))
    found = totals.limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} membership patterns")
    capacities = {tuple(row.pattern_): row.total_ for row in found}
    means = {tuple(row.pattern_): row.mean_ for row in found}
    wanted_of, given = quotas(capacities), dict.fromkeys(capacities, 0.0)
    for group in linked_patterns(capacities):
        wanted = {s: wanted_of[s] for pattern in group for s in pattern}
        flows = route({k: capacities[k] for k in group}, wanted, copies)
        given |= {k: sum(to.values()) for k, to in flows.items()}
    whole = {k: min(copies, int(given[k] / total + 1e-9)) if total else 0 for k, total in capacities.items()}
    rest = {k: max(0.0, given[k] - whole[k] * total) for k, total in capacities.items()}

    spark = documents.sparkSession
    kinds = "pattern_ array<string>, mean_ double"
    table = spark.createDataFrame([(list(k), means[k]) for k in capacities], kinds)
    small = F.expr("words_ <= mean_")
    narrow = _matched(narrow, table).withColumn("small_", small)
    placed, _, _ = with_running_totals(narrow, ["pattern_", "small_", "draw_"], "words_")
    starts = {
        (tuple(row.pattern_), row.small_): (row.start_, row.size_)
        for row in placed.groupBy("pattern_", "small_").agg(F.min("before_").alias("start_"), F.sum("words_").alias("size_")).collect()
    }
    cuts: dict = {}
    taken = dict.fromkeys(capacities, 0)
    for part in (False, True):
        wanted = []
        for k in capacities:
            start, held = starts.get((k, part), (0, 0))
            share = rest[k] - taken[k] if part else rest[k] * held / max(capacities[k], 1)
            wanted.append((list(k), float(start + share), share > 0))
        limits = spark.createDataFrame(wanted, "pattern_ array<string>, until_ double, some_ boolean")
        drawn = _matched(placed.filter(F.col("small_") == part), limits).filter("some_ and before_ + words_ / 2 <= until_")
        for row in drawn.groupBy("pattern_").agg(F.max("draw_").alias("cut_"), F.sum("words_").alias("sum_")).collect():
            cuts[tuple(row.pattern_), part] = row.cut_
            taken[tuple(row.pattern_)] += row.sum_

    plan = [(list(k), means[k], whole[k], cuts.get((k, False)), cuts.get((k, True))) for k in capacities]
    plan = spark.createDataFrame(plan, f"{kinds}, whole_ int, cut_large_ long, cut_small_ long")
    extra = F.coalesce(F.col("draw_") <= F.when(small, F.col("cut_small_")).otherwise(F.col("cut_large_")), F.lit(False))
    kept = [F.col("row_").getField(c).alias(c) for c in documents.columns if c != "copies"]
    return _matched(marked, plan).select(*kept, (F.col("whole_") + extra.cast("int")).alias("copies"))


def _matched(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Joins a table with one row per pattern, at most MAX_PATTERNS, on ``pattern_``."""
    return rows.join(F.broadcast(table), "pattern_")
