"""The conversation trie against plain Python, on made-up chats."""

import hashlib
import random
from collections import defaultdict

import pytest

from offerscope.llm import jobs, prefix_trie


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes of the chats' prefixes, computed one by one."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, said in sorted(chats.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
            if d:
                children[tuple(said[:d - 1])].add(tuple(said[:d]))
    out = set()
    for node, convs in members.items():
        below, leaves, saved = [node], 0, 0
        while below:
            at = below.pop()
            below += children[at]
            leaves += not children[at]
            saved += (len(members[at]) - 1) * len(at[-1][1].split()) if at else 0
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(node))
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]), leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("at_once,siblings", [(1 << 16, 1 << 14), (20, 3)])
def test_trie_equals_plain_python(spark, at_once, siblings):
    random.seed(6)
    # Made up for the test: few different turns, so that beginnings are shared; many equal chats; silent ones.
    turn = lambda: (random.choice(("user", "")), random.choice(("hi", "hi  there", "", "é a b")))
    chats = {c: [turn() for _ in range(random.randrange(5))] for c in range(-3, 60)} | {c: [("user", "same old"), ("bot", "x")] for c in range(100, 150)}
    rows = [(c, None if i == 0 else i, r or None, t or None, "clash", 0) for c, said in chats.items() for i, (r, t) in enumerate(said)]
    rows.append((None, 1, "user", "nobody's", "clash", 0))
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string, no int").repartition(3)
    found = jobs.shared_beginnings(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"),
                                   at_once=at_once, siblings=siblings).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_trie(chats)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert jobs.shared_beginnings(turns, turns).collect() == []


def test_positions_in_a_linked_list(spark):
    order = list(range(0, 900, 3))
    random.seed(1)
    random.shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    found = prefix_trie.list_positions(links, at_once=50).collect()
    assert sorted(found, key=lambda r: r.position) == [(i, n) for n, i in enumerate(order)]
