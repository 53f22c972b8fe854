"""The prefix trie against one built from all prefixes, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from canvass.llm import conversation_trie as ct

NONE = hashlib.sha256(b"").hexdigest()


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    saved, leaves = defaultdict(int), defaultdict(int)
    for path, members in nodes.items():
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(members) - 1) * len(path[-1][1]) if path else 0
            leaves[path[:d]] += path not in children
    return {(m[0], len(p), nodes[p[:-1]][0] if p else None, len(m), len(children.get(p, ())), leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(p)).encode()).hexdigest())
            for p, m in nodes.items()}


def rows(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def trie(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    return [tuple(r) for r in ct.build_trie(ct.turn_sequences(table)).collect()]


def test_trie_equals_one_of_all_prefixes(spark):
    draw = random.Random(7)
    # Made-up turns: few different ones, so that most openings are shared.
    turns = [("user", "hé"), ("user", "hello"), ("assistant", "hi there"), ("assistant", ""), ("", "")]
    conversations = {c: draw.choices(turns, k=draw.randrange(1, 7)) for c in range(1, 400)}
    conversations |= {c: [turns[0]] * 40 for c in range(400, 500)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that ranges have neighbours
    try:
        found = trie(spark, rows(conversations))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    # A null turn comes first; null role and text are empty; rows without a conversation are left out.
    found = trie(spark, [(1, 1, "user", "b"), (1, None, None, None), (2, 1, "", ""), (2, 2, "user", "b"),
                         (3, 5, "user", "x"), (3, 5, "user", "x"), (None, 1, "user", "b")])
    assert set(found) == expected({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "x")] * 2})
    tied = [(c, 1, "user", t) for c, order in ((1, "ab"), (2, "ba")) for t in order]
    assert {r[3] for r in trie(spark, tied)} == {2}


def test_conversations_without_turns_belong_to_the_root(spark):
    kind = "conv_id long, turns array<struct<key:bigint,size:bigint>>"
    found = ct.build_trie(spark.createDataFrame([(5, []), (3, None)], kind)).collect()
    assert [tuple(r) for r in found] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
    assert ct.build_trie(spark.createDataFrame([], kind)).count() == 0
