"""The prefix tree and the chat format against brute force.  All turns here are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm.chat_format import CONTROLS, ESCAPE, chat_windows, read_targets, read_turns
from kestrel.llm.prefix_trie import prefix_trie
from kestrel.llm.radix_tree import RadixTree

SCHEMA = "conv_id long, turn int, role string, text string, depth int, window string"


def table(spark, turns):
    return spark.createDataFrame([(*t, 3, "w") for t in turns], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def turns():
    """Conversations that share their beginnings in groups, a few very long."""
    rng = random.Random(2)
    out = []
    for c in range(-3, 200):
        said = [("system" if d == 0 and c % 3 == 0 else ("user", "assistant")[d % 2], f"t{rng.randrange(1 + c % 4)} " * (1 + d))
                for d in range(rng.randrange(1, 9) if c % 50 else 300)]
        out += [(c, d, *s) for d, s in enumerate(said)]
    out += [(400, None, None, None), (400, 1, "user", ""), (401, 0, "assistant", " \n"), (402, 0, "", "x" * 5000), (402, 0, "", "x" * 5000)]
    return out


def ordered(turns):
    found = defaultdict(list)
    for c, turn, role, text in turns:
        found[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(v)] for c, v in found.items()}


@pytest.mark.parametrize("range_turns", [500_000, 60])
def test_prefix_tree_equals_brute_force(spark, turns, range_turns):
    """Small ranges cut the tree in many places."""
    whole = ordered(turns) | {777: [], 12: ordered(turns)[12]}
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, said in whole.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
            if d:
                below[tuple(said[:d - 1])].add(tuple(said[:d]))
        ends[tuple(said)].append(c)
    leaves, saved, want = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in below[p]) or 1
        saved[p] = sum(saved[q] for q in below[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
        want.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(below[p]), leaves[p], saved[p],
                     hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()))
    more = spark.createDataFrame([(777,), (777,), (12,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(table(spark, turns), more, range_turns).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_prefix_tree_of_nothing(spark):
    assert prefix_trie(table(spark, [])).count() == 0


def test_radix_tree_finds_every_key_through_all_layouts():
    rng = random.Random(3)
    keys = {bytes(rng.randrange(k) for _ in range(rng.randrange(5))) for k in (2, 14, 40, 256) for _ in range(800)}
    tree = RadixTree()
    for i, key in enumerate(sorted(keys, key=lambda k: hash(k))):
        tree.insert(key, i)
    found, width = {tree.root: b""}, set()
    for node, above, end in tree.from_the_top():
        if above:
            found[node] = found[above] + node.path
            assert above.child(node.path[0]) is node
        assert len(found[node]) == end
        width.add(len(node.children))
    assert {k for n, k in found.items() if n.entry >= 0} == keys and max(width) == 256 and any(16 < w <= 48 for w in width)


@pytest.mark.parametrize("budget,history", [(2048, 512), (60, 20), (1, 0)])
def test_chat_windows_hold_every_turn_once(spark, turns, budget, history):
    controls = [(500 + i, i, "assistant", f"{c[:3]}{c}{ESCAPE}{c}{c[0]}") for i, c in enumerate((*CONTROLS, ESCAPE, ESCAPE + "<"))]
    controls += [(600, 0, CONTROLS[1] + "\n", "a"), (600, 1, "assistant", CONTROLS[2]), (600, 2, "assistant", "b<")]
    windows = chat_windows(table(spark, turns + controls), budget, history)
    rows = windows.select("*", read_turns(F.col("text")).alias("turns"), read_targets(F.col("text"), F.col("loss")).alias("learned")).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.conv_id, r.window)):
        found[r.conv_id].append(r)
    whole = ordered(turns + controls)
    assert set(found) == set(whole)
    for c, said in whole.items():
        got = found[c]
        assert [tuple(t) for r in got for t in r.turns[len(r.turns) - r.new_turns:]] == said
        assert [t for r in got for t in r.learned] == [t for role, t in said if role == "assistant"]
        kept = said[0][0] == "system"
        for r in got:
            assert not kept or tuple(r.turns[0]) == said[0]
            assert r.n_tokens == sum(len(t.text.split()) + 4 for t in r.turns)
            assert r.n_tokens <= budget or len(r.turns) <= 1 + kept
            assert r.window == 0 or sum(len(t.text.split()) + 4 for t in r.turns[kept:len(r.turns) - r.new_turns]) <= history
    if budget == 60:
        assert any(len(r.turns) > r.new_turns + 1 for r in rows)


def test_chat_windows_of_nothing(spark):
    assert chat_windows(table(spark, [])).count() == 0
