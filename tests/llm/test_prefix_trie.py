"""The prefix trie against a plain one made of dictionaries, on small made-up conversations."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from talentscan.llm.prefix_trie import SlotTable, in_turn_order, prefix_trie

KIND = "conv_id long, turns array<struct<role:string,text:string>>"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    rows = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(i) for i, length in sorted(inside) if length == len(node))
        rows.append((
            min(inside)[0], len(node), min(members[node[:-1]])[0] if node else None, len(inside),
            sum(len(other) == len(node) + 1 for other in below),
            sum(not any(o[: len(other)] == other and len(o) > len(other) for o in below) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda row: row[:2])


def _conversations(count, seed):
    """Few different turns, so that beginnings and whole conversations recur; some have no turns, one has very many."""
    rng = random.Random(seed)
    kinds = [("user", "hi"), ("user", "hé 😀"), ("assistant", ""), ("", "hello"), ("system", "be brief"), ("", "")]
    found = [(i * 37, [rng.choice(kinds[: 2 + i % 5]) for _ in range(rng.randint(0, 5))]) for i in range(count)]
    found += [(100_000 + i, [("user", "hi"), ("assistant", "again")]) for i in range(count)]
    return [*found, (-5, [("user", "on"), ("assistant", "on")] * 60)]


@pytest.mark.parametrize("shards", [1, 7])
def test_trie_matches_a_plain_one(spark, shards):
    conversations = _conversations(150, seed=shards)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = prefix_trie(spark.createDataFrame(conversations, KIND)).select(COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((tuple(r) for r in found), key=lambda row: row[:2]) == plain_trie(conversations)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], KIND)).collect() == []
    root = prefix_trie(spark.createDataFrame([(7, [])], KIND)).select(COLUMNS).collect()
    assert [tuple(r) for r in root] == plain_trie([(7, [])])


def test_turns_are_put_in_order(spark):
    turns = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "assistant", "b"), (1, 2, "user", "c")]
    rows = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn long, role string, text string, turns string")
    expected = [("", "a"), ("user", ""), ("assistant", "b"), ("user", "c"), ("user", "c")]
    assert [tuple(t) for t in in_turn_order(rows).first().turns] == expected


def test_slots_are_gapless_and_checked():
    digests = np.random.default_rng(3).integers(0, 2**64, (5000, 2), np.uint64)
    digests[:100, 0] = 7  # equal in one half
    table = SlotTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()
