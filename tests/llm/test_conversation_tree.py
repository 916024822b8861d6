"""The prefix tree against one built turn by turn in a dictionary."""

import hashlib
import random
from collections import defaultdict

import pytest

from fleetlake.llm import conversation_tree
from fleetlake.llm.conversation_tree import prefix_tree, with_fingerprints

SCHEMA = "conv_id long, turn long, role string, text string, x string, depth string"


def plain_tree(conversations):
    """Figures of every node by (smallest member, depth), by walking all prefixes."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    rows = {}

    def visit(path):
        leaves, saved = (0 if children[path] else 1), (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        for child in children[path]:
            more = visit(child)
            leaves, saved = leaves + more[0], saved + more[1]
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows[min(members[path]), len(path)] = (
            min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest())
        return leaves, saved

    if conversations:
        visit(())
    return rows


def made_up_conversations():
    """Invented chats: many share their first turns, some are copies, some have no turns."""
    rng = random.Random(11)
    chats = {}
    for c in rng.sample(range(-50, 5000), 400):
        known = chats[rng.choice(list(chats))] if chats and rng.random() < 0.8 else []
        chats[c] = known[:rng.randint(0, 7)] + [(rng.choice(["user", "bot", ""]), f"é{rng.randint(0, 3)}") for _ in range(rng.randint(0, 3))]
    return chats


@pytest.mark.parametrize("block", [conversation_tree.BLOCK, 2])
def test_tree_equals_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_tree, "BLOCK", block)
    chats = made_up_conversations()
    rows = [(c, None if d == 0 else d * 3, role or None, text, "", "") for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "", "")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*chats, None, 7_000]], "conv_id long")
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
             for r in with_fingerprints(prefix_tree(turns, ids)).collect()}
    assert found == plain_tree(chats | {7_000: []})


def test_long_conversations_repeated_rows_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BLOCK", 64)
    rows = [(1, i, "user", "a", None, None) for i in range(700)] + [(2, 5, "user", "a", None, None)] * 690 + [(3, 1, None, None, None, None)]
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_leaves, r.saved_tokens)
             for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).nodes.collect()}
    assert len(found) == 702
    assert found[1, 0] == (3, 2, 690) and found[1, 690] == (2, 1, 1) and found[1, 691] == (1, 1, 0) and found[3, 1] == (1, 1, 0)
    assert with_fingerprints(prefix_tree(spark.createDataFrame([], SCHEMA))).count() == 0
