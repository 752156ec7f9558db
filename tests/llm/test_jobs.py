"""The corpus jobs over stored tables with odd rows, each against a plain version of its result."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentscan.llm import host_trust, queries, toxicity
from talentscan.llm.decontamination import benchmark_hits
from talentscan.llm.line_spread import without_boilerplate
from talentscan.llm.nearest import nearest_neighbours

ODD_TEXTS = [None, "", "  \n ", "one", "é \u00a0 ü", "x" * 50_000, "same words here", "same words here"]


def _stored(spark, folder, **tables):
    """Writes each table, given as rows and schema, into the folder, with an extra column of a clashing name."""
    for name, (rows, kind) in tables.items():
        spark.createDataFrame(rows, kind).withColumn("score", F.lit("x")).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _documents(count=300):
    """Made-up texts of random length from sources of unequal size, some of them null."""
    rng = random.Random(11)
    texts = ODD_TEXTS + [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 60))) for _ in range(count)]
    return [(i, text, rng.choice(["en", None]), rng.choice(["b", "b", "b", "b", "c", "a", None])) for i, text in enumerate(texts)]


KIND = "doc_id long, text string, lang string, source string"


def test_shards_of_all_documents(spark, tmp_path):
    documents = _documents()
    rows = queries.byte_balanced_shards(spark, _stored(spark, tmp_path, documents=(documents, KIND))).collect()
    texts = {i: (text or "").encode() for i, text, *_ in documents}
    assert {r.doc_id: (r.size, r.law, r.grown_shard) for r in rows} == {i: (len(t) + 8, "bytes", None) for i, t in texts.items()}
    assert all(r.text_crc32 == (None if documents[r.doc_id][1] is None else zlib.crc32(texts[r.doc_id])) for r in rows)
    held, slots = Counter(), defaultdict(list)
    for r in rows:
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and set(held) <= set(range(24))
    largest = max(r.size for r in rows)
    assert max(held.values()) <= sum(held.values()) / 24 + largest


def _plain_targets(sizes):
    """Fills the sources in small steps by weight until the wanted total is reached; full ones stop."""
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    filled, step = dict.fromkeys(sizes, 0.0), sum(sizes.values()) / 1e5
    while sum(filled.values()) < 1.5 * sum(sizes.values()) - 1e-6:
        for s in sizes:
            filled[s] = min(2.0 * sizes[s], filled[s] + weights[s] * step)
    return filled


def test_mix_of_all_documents(spark, tmp_path):
    documents = _documents(1500)
    folder = _stored(spark, tmp_path, documents=(documents, KIND))
    rows = queries.source_mix(spark, folder).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in documents}
    sizes, taken = Counter(), Counter()
    for i, _, _, source in documents:
        sizes[source] += words[i]
    targets = _plain_targets(sizes)
    for r in rows:
        source = documents[r.doc_id][3]
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[source]) and r.taken in (0, r.size, 2 * r.size)
        assert r.target == pytest.approx(targets[source], rel=1e-3)
        taken[source] += r.taken
    assert len(rows) == len(documents) and all(taken[s] == pytest.approx(targets[s], abs=60) for s in sizes)
    assert sorted(rows) == sorted(queries.source_mix(spark, folder).collect())


def test_learned_jobs_return_every_document(spark, tmp_path):
    rng = random.Random(5)
    # Made-up languages with words of their own; "vilefoo" plays the word of abuse.
    words = {"ab": ["aba", "bab", "baa"], "xy": ["xyx", "yyx", "xxy"]}
    documents, labels = [], []
    for i in range(600):
        lang, toxic = rng.choice(["ab", "xy"]), int(rng.random() < 0.3)
        text = " ".join(rng.choices(words[lang], k=40)) + (" vilefoo." if toxic else ".")
        documents.append((i, text, lang if i % 7 else None, "s"))
        labels.append((i, 1, toxic))
    truth = {i: "ab" if "aba" in text or "bab" in text else "xy" for i, text, *_ in documents}
    documents += [(600 + i, text, None, None) for i, text in enumerate([None, "", "12 ?!"])]
    folder = _stored(spark, tmp_path, documents=(documents, KIND), labels=(labels, "doc_id long, quality int, toxic int"))
    found = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert len(found) == len(documents) and all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert all(found[i].lang_pred == truth.get(i, "und") and 0 <= found[i].score <= 1 for i in found)
    scores = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert len(scores) == len(documents) and all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in scores.items())
    assert all(r.predicted == int(r.score >= 0.3) for r in scores.values())
    assert {i: r.predicted for i, r in scores.items()} == {i: 0 for i in scores} | {i: toxic for i, _, toxic in labels}


def test_lines_on_many_sites_match_exact_counts(spark):
    # Made-up lines on 1 to 90 sites, with repeats on one site.
    texts = defaultdict(list)
    for spread in range(1, 91):
        for site in range(spread):
            texts[site, spread % 2] += [f"line {spread}"] * (1 + spread % 3)
    rows = [(i, "\n".join(lines), f"site {site}") for i, ((site, _), lines) in enumerate(texts.items())]
    cleaned = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=40)
    for r in cleaned.collect():
        expected = [line for line in rows[r.doc_id][1].split("\n") if int(line.split()[1]) < 40]
        assert r.text == "\n".join(expected)


def _plain_address(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    return small, re.split("[?#]", rest[len(host) :])[0]


def test_rules_on_random_addresses(spark, tmp_path):
    rng = random.Random(9)
    hosts = ["net", "a.NET", "example.net", "www.Example.net", "example.com", "x.example.com", "notexample.com", "org", "É.org", "xorg", ""]
    paths = ["", "/", "/en/", "/en", "/de/x?y#z", "/fr/#a", "/fr/a/b", "?/en/", "#x", "/En/1"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    urls += [None, "", "example.net/en/", "a://b://c/d", *urls[:5]]
    folder = _stored(spark, tmp_path, pages=([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string"))
    rows = {r.page_id: r for r in queries.judged_pages(spark, folder).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path = _plain_address(url)
        fits = [
            rule for rule in queries.URL_RULES
            if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])
        ]
        rule = max(fits, key=len, default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == queries.URL_RULES[rule] if rule else rows[i].verdict in ("allow", "block")


def test_ranks_match_dense_iteration(spark):
    draw = np.random.default_rng(8)
    weights = draw.integers(1, 5, (12, 12)) * (draw.random((12, 12)) < 0.25)
    np.fill_diagonal(weights, 0)
    trust, distrust = np.zeros(12), np.zeros(12)
    trust[[0, 3]], distrust[[1, 5]] = (1.0, 0.5), (1.0, 0.25)
    links = [(f"h{a}", f"h{b}", int(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    seeds = [(f"h{i}", float(trust[i]), float(distrust[i])) for i in range(12)]
    found = host_trust.propagated(
        spark.createDataFrame(links, "a string, b string, weight long"), spark.createDataFrame(seeds, "host string, trust double, distrust double")
    )
    forward, backward = (w / np.maximum(w.sum(axis=1, keepdims=True), 1) for w in (weights, weights.T))
    t, d, e = start_t, start_d, _ = trust / trust.sum(), distrust / distrust.sum(), distrust
    for _ in range(host_trust.ROUNDS):
        t = 0.85 * t @ forward + 0.15 * start_t
        d = 0.85 * d @ backward + 0.15 * start_d
        e = distrust + 0.85 * (1 - distrust) * (forward @ e)
    got = {r.host: (r.trust, r.distrust, r.exposure) for r in found.collect()}
    for i in range(12):
        assert got.get(f"h{i}", (0, 0, 0)) == pytest.approx((t[i], d[i], e[i]), abs=1e-9)


def test_large_hosts_get_the_same_verdicts(spark, monkeypatch):
    pages = [(i, f"http://{host}/{i}", '<a href="http://bad.net/">x</a>' if host == "farm.io" else "") for i, host in enumerate(["farm.io", "fine.io"] * 50 + ["bad.net", "rare.io"])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = []
    for share in (0.0, 0.1, 2.0):  # all hosts are large, some are, none is
        monkeypatch.setattr(host_trust, "LARGE_HOST", share)
        found.append(sorted(host_trust.judged(df, {"net/": "block"}).collect(), key=lambda r: r.page_id))
    assert found[0] == found[1] == found[2] and len(found[0]) == len(pages)
    assert Counter(r.verdict for r in found[0]) == {"block": 51, "allow": 51}


def test_operators_on_empty_tables(spark):
    texts = spark.createDataFrame([], "doc_id long, text string, source string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert host_trust.judged(pages, queries.URL_RULES).count() == 0
    assert nearest_neighbours(vectors, vectors, 5).count() == 0
    assert benchmark_hits(texts, texts.select(F.col("doc_id").alias("item_id"), "text"), ["doc_id"]).count() == 0
    assert toxicity.with_evidence(texts, toxicity.fit(texts, labels)).count() == 0
