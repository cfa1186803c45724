"""The trie against one built turn by turn in plain Python."""

import hashlib
import random
from collections import Counter

import pytest

from tagwarden.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string, weight int"


def expected(turns, more=()):
    talks = {conversation: [] for conversation in more}
    for conversation, turn, role, text in turns:
        if conversation is not None:
            talks.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conversation: tuple(turn[2:] for turn in sorted(found)) for conversation, found in talks.items()}
    members = {}
    for conversation, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(conversation)
    children, leaves, saved = (Counter() for _ in range(3))
    children.update(node[:-1] for node in members if node)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if talks[c] == node)
    return Counter(
        (min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, found in members.items()
    )


def found(spark, turns, more=None):
    """The rows have columns named like the operator's own, which must not disturb it."""
    conversations = None if more is None else spark.createDataFrame([(c, "x") for c in more], "conv_id long, node string")
    trie = prefix_trie(spark.createDataFrame([(*turn, "x", 3) for turn in turns], TURNS), conversations)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return Counter(map(tuple, trie.select(*columns).collect()))


# The turns below are made up for the tests.
@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_plain_one(spark, seed):
    draw = random.Random(seed)
    turns = [
        (conversation * 700, turn, draw.choice(["user", None]), draw.choice(["a", "bb", "", None]))
        for conversation in range(60)
        for turn in range(draw.randrange(1, 6))
    ]
    assert found(spark, turns, more=[5, 5, 700]) == expected(turns, more=[5, 700])


def test_copies_and_odd_rows(spark):
    turns = [(c, t, "user", text) for c in range(3000) for t, text in ((0, "hello"), (1, "who are you?"))]
    turns += [(9000, 0, "user", "hello"), (9001, None, "user", "hello"), (9001, 0, "user", "x" * 100_000), (9002, 0, "user", "hello")]
    turns += [(9003, 0, "user", "same"), (9003, 0, "user", "same"), (None, 0, "user", "nobody's")]
    assert found(spark, turns) == expected(turns)


def test_role_and_text_are_told_apart(spark):
    turns = [(1, 0, "ab", "c"), (2, 0, "a", "bc")]
    assert found(spark, turns) == expected(turns)


def test_no_turns(spark):
    assert found(spark, []) == Counter()
    assert found(spark, [], more=[4, 3]) == expected([], more=[4, 3])
