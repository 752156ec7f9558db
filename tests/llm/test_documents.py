"""Operators over documents, each against a plain version on small made-up texts with odd rows."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentscan.llm import grams, language, mixing, quality, sharding, toxicity
from talentscan.llm.decontamination import benchmark_hits, hit_words
from talentscan.llm.line_spread import without_boilerplate
from talentscan.llm.near_duplicates import _compared, near_duplicates
from talentscan.session import checkpoint_root

KIND = "doc_id long, text string, source string, shard string, row_ string"


def _documents(spark, texts, sources=("a", "b", None)):
    """Documents with clashing extra columns."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "mine", "x") for i, t in enumerate(texts)], KIND)


def _texts(count=120, seed=3):
    """Made-up texts: random ones, exact and near copies, short, empty and null ones, and a very long one."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n ", "one", "One", "two words", "x" * 300_000]
    base = [rng.choice(words) for _ in range(150)]
    for i in range(count):
        text = list(base) if i % 3 == 0 else [rng.choice(words) for _ in range(rng.randint(3, 200))]
        for _ in range(rng.randint(0, 6) if i % 3 == 0 else 0):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))
    return [*texts, *texts[-10:]]


def _plain_groups(texts, percent):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_match_all_pairs(spark, percent):
    texts = _texts()
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(_documents(spark, texts), percent=percent).collect()}
    assert got == _plain_groups(texts, percent)


def test_each_text_of_a_repeated_id_is_compared_by_its_own_words():
    first, second = (" ".join(f"{c}{i}" for i in range(30)) for c in "xy")
    rows = pa.RecordBatch.from_pydict({"a": [1, 1], "b": [2, 3], "text_a": [first, second], "text_b": [first, second]})
    assert next(_compared(5, 80)(iter([rows]))).column("b").to_pylist() == [2, 3]


def test_benchmark_hits_match_a_plain_search(spark):
    texts = _texts(40)
    items = [(1, texts[7]), (2, "two words"), (3, None), (4, ""), (10, " ".join(texts[8].split()[:12]))]
    found = benchmark_hits(_documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found.select("*", hit_words().alias("hit")).collect()}
    for i, text in enumerate(texts):
        words, hit, owners = (text or "").lower().split(), set(), set()
        for item, item_text in items:
            own = (item_text or "").lower().split()
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        owners.add(str(item))
        assert got[i] == (len(words), len(hit), sorted(owners))


def test_shards_are_contiguous_and_even(spark):
    documents = _documents(spark, _texts()[7:])
    rows = sharding.balanced_shards(documents, 5, F.length("text")).orderBy("doc_id").collect()
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += len(r.text)
        slots[r.shard].append(r.slot)
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len(r.text) for r in rows)


def test_shards_keep_no_copy_of_the_texts(spark):
    rng = random.Random(5)
    texts = ["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(3000)) for _ in range(60)]  # hardly compressible
    documents = _documents(spark, texts)
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark))
    root = path.getFileSystem(spark._jsc.hadoopConfiguration())
    before = root.getContentSummary(path).getLength()
    assert sharding.balanced_shards(documents, 5, F.length("text")).count() == len(texts)
    assert root.getContentSummary(path).getLength() - before < 3000 * len(texts)


def test_rows_equal_in_id_and_text_take_slots_of_their_own(spark):
    rows = [(i, text) for i, text in [(1, "one"), (None, "none"), (2, "two"), (None, None)] for _ in range(3)] + [(2, "other")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.balanced_shards(documents, 2, F.length("text"), tie=F.col("text")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in placed) == sorted((i or 0, t or "") for i, t in rows)
    for shard in (0, 1):
        own = sorted((r for r in placed if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        assert [(r.doc_id or 0, r.text or "") for r in own] == sorted((r.doc_id or 0, r.text or "") for r in own)


def test_flow_repeats_only_what_fresh_words_cannot_fill():
    given = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60}, 2)
    taken = {k: sum(v.values()) for k, v in given.items()}
    assert sum(taken.values()) == pytest.approx(210) and all(taken[k] <= c + 1e-6 for k, c in {("a",): 100, ("b",): 10}.items())


def test_mix_reaches_its_targets(spark):
    documents = _documents(spark, _texts(400)[7:]).withColumn("n", F.size(F.split("text", " ")))
    sizes = {r.source: r.n for r in documents.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    quotas = {"a": 0.3 * sizes["a"], "b": 1.6 * sizes["b"], None: 2.0 * sizes[None]}
    drawn = mixing.draw(documents, F.array("source"), F.col("n"), [F.col("doc_id")], lambda _: quotas)
    got = {r.source: r.n for r in drawn.groupBy("source").agg(F.sum(F.col("n") * F.col("copies")).alias("n")).collect()}
    assert {k: pytest.approx(v, abs=100) for k, v in quotas.items()} == got


def test_widespread_lines_go_and_others_stay(spark):
    texts = [f"own {i}\n  Share this page \nown {i}" for i in range(12)] + [None, "", "Share this page"]
    rows = without_boilerplate(_documents(spark, texts, "abcdef"), min_sites=5).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*[f"own {i}\nown {i}" for i in range(12)], None, "", ""]
    few = without_boilerplate(_documents(spark, texts, "abcd"), min_sites=5)
    assert few.agg(F.sum("lines_removed")).first()[0] == 0


def test_widespread_lines_go_without_an_id(spark):
    rows = [(None if i % 2 else i, f"own {i}\nShare this page", "abcdef"[i % 6]) for i in range(12)]
    cleaned = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=5)
    assert {r.text for r in cleaned.collect()} == {f"own {i}" for i in range(12)}


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    rng = random.Random(1)
    # Made-up labelled texts; "vilefoo" plays the word of abuse.
    rows = [(i, " ".join(rng.choice("abcdefgh") * 4 for _ in range(30)) + (" vilefoo" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    texts = ["such a V1LеF00 thing", "such a nice thing", None, ""]
    scores = [r.score for r in toxicity.with_evidence(_documents(spark, texts), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.3


def test_every_clear_word_of_abuse_is_learned(spark):
    rng = random.Random(2)
    # Made-up labelled texts; "vilefoo", "grimbar" and "nastqux" play words of abuse, and the first occurs in all toxic texts.
    abuse = [" vilefoo", " vilefoo grimbar", " vilefoo nastqux grimbar"]
    rows = [(i, " ".join(rng.choice("abcdefgh") * 4 for _ in range(30)) + (abuse[i % 3] if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    texts = ["such a vilefoo thing", "such a grimbar thing", "such a nastqux thing", "such a nice thing"]
    scores = [r.score for r in toxicity.with_evidence(_documents(spark, texts), model).orderBy("doc_id").collect()]
    assert min(scores[:3]) > 0.5 and scores[3] < 0.3


def test_chance_matches_in_long_texts_do_not_add_up(spark):
    rng = random.Random(3)

    def text(words, share):
        return " ".join("murkfoo" if rng.random() < share else rng.choice("abcdefgh") * 4 for _ in range(words))

    # Made-up labelled texts; toxic ones say "murkfoo" often, others now and then.
    rows = [(i, text(100, 0.1 if i % 4 == 0 else 0.0005), int(i % 4 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    texts = [text(60_000, 0.0005), text(60_000, 0.1), text(100, 0.1)]
    scores = [r.score for r in toxicity.with_evidence(_documents(spark, texts), model).orderBy("doc_id").collect()]
    assert scores[0] < 0.3 and min(scores[1:]) > 0.5


def test_languages_and_quality_on_odd_rows(spark):
    # Made-up languages with letters of their own.
    rows = [(i, " ".join(random.Random(i).choices(["aba", "bab", "baa"] if i % 2 else ["xyx", "yyx", "xxy"], k=30)) + ".", "ab" if i % 2 else "xy") for i in range(200)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id"))
    found = language.identified(_documents(spark, ["baba aba", "yx xyx", None, "", "123 !"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["ab", "xy", "und", "und", "und"]
    junk = ["$$## %% ## @@ 12 $$ ## %% !! ## " * 3] * 60
    documents = _documents(spark, [r[1] for r in rows] + junk + [None, ""])
    scores = [r.quality_score for r in quality.scored(documents, quality.fit(documents, F.col("doc_id"))).orderBy("doc_id").collect()]
    assert min(scores[:200]) > max(scores[200:])


def test_empty_tables(spark):
    empty = _documents(spark, ["x"]).filter("false")
    assert near_duplicates(empty).count() == 0
    assert sharding.balanced_shards(empty, 3, F.length("text")).count() == 0
    assert without_boilerplate(empty).count() == 0
    assert language.identified(empty, language.fit(empty.withColumn("lang", F.lit("en")), F.col("doc_id"))).count() == 0
    assert quality.scored(empty, quality.fit(empty, F.col("doc_id"))).count() == 0
    assert mixing.draw(empty, F.array("source"), F.length("text"), [F.col("doc_id")], lambda _: {}).count() == 0


def test_training_texts_are_drawn_at_any_size(spark, monkeypatch):
    assert grams.draw_limit(1.0) == 2**63 - 1 and grams.draw_limit(5.0) == 2**63 - 1
    drawn = spark.range(20_000_000).filter(F.xxhash64("id") <= grams.draw_limit(5e-7)).count()
    assert 1 <= drawn <= 40
    texts = _documents(spark, ["aba bab.", "xyx yyx."]).withColumn("lang", F.lit("en"))
    monkeypatch.setattr(language, "MAX_LABELLED", 1e-12)
    monkeypatch.setattr(quality, "MAX_TRAINING", 1e-12)
    for fit in (language.fit, quality.fit):
        with pytest.raises(RuntimeError, match="no text was drawn"):
            fit(texts, F.col("doc_id"))


def test_accents_and_invisible_characters_hide_no_word():
    assert toxicity.fold("mo\u0301ro\u200bn m\u00f3r\u00adon") == "moron moron"


def test_lines_with_other_white_space_around_them_are_equal(spark):
    # Made-up boilerplate on six sites, with different line ends.
    texts = [f"own {i}\n{before}All rights reserved{after}" for i, (before, after) in enumerate([("", ""), ("", "\r"), ("\t", ""), (" ", "\r"), ("", " \t"), ("", "")])]
    found = without_boilerplate(_documents(spark, texts, sources=tuple("abcdef")), min_sites=5)
    assert [r.text.strip() for r in found.orderBy("doc_id").collect()] == [f"own {i}" for i in range(6)]
