"""Nearest neighbours against brute force, and page verdicts on a made-up link graph."""

import numpy as np

import pytest

from talentscan.llm import host_trust, nearest
from talentscan.llm.nearest import nearest_neighbours


def test_nearest_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 6)) * draw.uniform(0.1, 3, (1500, 1))
    vectors[200:900] = vectors[7]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 6), (5002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (5003, [float("nan")] * 6), (5004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 1500, 50):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        assert got[query] == np.lexsort((np.arange(1500), -scores))[:20].tolist()
    assert set(got) == set(range(0, 1500, 50))


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_groups_around_pivots_lose_no_neighbour(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 100)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 16)
    visited = spark.sparkContext.accumulator(0)
    search = nearest._searched

    def counted(*given):
        run = search(*given)

        def counting(vectors, queries):
            visited.add(vectors.num_rows * queries.num_rows)
            return run(vectors, queries)

        return counting

    monkeypatch.setattr(nearest, "_searched", counted)
    draw = np.random.default_rng(6)
    vectors = np.repeat(draw.normal(size=(20, 5)) * 3, 100, axis=0) + draw.normal(size=(2000, 5)) * spread
    vectors[500:1100] = vectors[3]  # a group of copies larger than a shard
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000 + i, [float(i + 1), 1.0]) for i in range(5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 2000, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        assert got[query] == np.lexsort((np.arange(2000), -scores))[:10].tolist()
    assert got[9000] == [9004, 9003, 9002, 9001]
    if spread < 1:  # tight groups: most are never looked at
        assert visited.value < 0.7 * 2000 * 100


def test_repeated_vectors_take_one_place(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    twice = spark.createDataFrame(rows + rows[:150], "vec_id long, embedding array<double>")
    found = [
        [tuple(r) for r in nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 20).orderBy("query_id", "rank").select("query_id", "rank", "vec_id").collect()]
        for df in (once, twice)
    ]
    assert found[0] == found[1] and len(found[0]) == 6 * 20


def test_rules_decide_and_links_judge_the_rest(spark):
    def link(host):
        return f'<a href="http://{host}/x">x</a>'

    pages = [
        (1, "http://Good.org/fr/1", link("friend.io")),
        (2, "https://bad.net/", link("elsewhere.io")),
        (3, "http://friend.io/a?b", ""),
        (4, "http://farm.io/a#b", link("bad.net")),
        (5, "http://bad.net", None),
        (6, None, None),
        (7, "no address", ""),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judged(df, {"net/": "block", "org/fr/": "allow"}).collect()}
    assert got == {
        1: ("good.org", "/fr/1", "org/fr/", "allow"),
        2: ("bad.net", "/", "net/", "block"),
        3: ("friend.io", "/a", None, "allow"),
        4: ("farm.io", "/a", None, "block"),
        5: ("bad.net", "", None, "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_a_little_distrust_blocks_no_host(spark):
    bad_link = '<a href="http://bad.net/x">x</a>'
    pages = [(f"http://s{i}.shared.com/{'de' if i < 3 else 'en'}/", "") for i in range(20)]
    pages += [(f"http://large.io/{'de' if i == 0 else 'en'}/{i}", "") for i in range(20)]
    pages += [("http://bad.net/", ""), *[(f"http://farm{i}.io/", bad_link) for i in range(8)]]
    pages += [("http://news.io/", bad_link + "".join(f'<a href="http://other{i}.io/">x</a>' for i in range(9)))]
    df = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    rules = {"net/": "block", "shared.com/de/": "block", "large.io/de/": "block"}
    blocked = {r.page_id for r in host_trust.judged(df, rules).filter("verdict = 'block'").collect()}
    assert {pages[i][0] for i in blocked} == {
        *[f"http://s{i}.shared.com/de/" for i in range(3)], "http://large.io/de/0", "http://bad.net/", *[f"http://farm{i}.io/" for i in range(8)]
    }
