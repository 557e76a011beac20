import random
from hashlib import sha256

import pytest

from visitflow.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def plain(conversations):
    """The trie's nodes from a dictionary of all prefixes."""
    members, ends = {}, {}
    for conv_id, turns in conversations:
        turns = tuple(turns or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    out = []
    for node, ids in members.items():
        subtree = [m for m in members if m[: len(node)] == node]
        inner = {m[:-1] for m in subtree if len(m) > len(node)}
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in subtree if m)
        digest = sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        children = sum(len(m) == len(node) + 1 for m in subtree)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), children, len(subtree) - len(inner), saved, digest))
    return sorted(out, key=str)


def made_up(seed, count):
    """Conversations from few different turns, many of them alike."""
    rng = random.Random(seed)
    turns = [("user", "é" * 3), ("user", "x"), ("bot", "x"), ("", ""), ("bot", "long " * 9)]
    common = [turns[i % 5] for i in range(7)]
    for conv_id in rng.sample(range(-50, 10 * count), count):
        start = common[: rng.choice([0, 2, 7, 7])]
        yield conv_id, start + [rng.choice(turns) for _ in range(rng.randrange(4))]


@pytest.mark.parametrize("size, turns", [(4096, 1 << 16), (5, 1 << 16), (4096, 12), (1, 1)])
def test_matches_dictionary_of_prefixes(spark, work, monkeypatch, size, turns):
    monkeypatch.setattr(conversation_trie, "CONVERSATIONS", size)
    monkeypatch.setattr(conversation_trie, "TURNS", turns)
    conversations = list(made_up(size, 150))
    got = conversation_trie.prefix_nodes(spark.createDataFrame(conversations, SCHEMA).repartition(3), work).collect()
    assert sorted(map(tuple, got), key=str) == plain(conversations)


def test_odd_conversations(spark, work):
    long = [("user", str(i)) for i in range(700)]
    conversations = [(1, None), (2, []), (5, long), (4, long[:699]), (3, [("us", "er:x")]), (7, [("user", ":x")])]
    got = conversation_trie.prefix_nodes(spark.createDataFrame(conversations, SCHEMA), work).collect()
    assert sorted(map(tuple, got), key=str) == plain(conversations)
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA), work).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 1, "a", "z"), (1, 2, "a", "y"), (None, 1, "a", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = conversation_trie.gather_turns(table).collect()
    assert [tuple(t) for t in row.turns] == [("", ""), ("a", "z"), ("a", "y"), ("b", "x")]
