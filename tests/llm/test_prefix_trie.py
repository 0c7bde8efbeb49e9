"""The prefix trie against one built from plain lists, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from factloom.llm.prefix_trie import find_close, prefix_trie, range_min

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, path string"


def plain_trie(rows, ids=()):
    turns = {c: [] for c in ids if c is not None}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, found in turns.items():
        path = tuple(t[2:] for t in sorted(found))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    is_leaf = {node: len(below[node]) == 1 for node in members}
    return {(min(convs), len(node)): (
        min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below[node]),
        sum(is_leaf[x] for x in below[node]), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x),
        hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, convs in members.items()}


def found_trie(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: branches, equal conversations, prefixes of others, nulls and one long conversation."""
    rng = random.Random(3)
    rows = []
    for conv_id in range(150):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else "bot", "t" * rng.choice([1, 1, 1, 2, 9]), "x", "y"))
    rows += [(c, t, "user", f"same {t}", "x", "y") for c in range(200, 260) for t in range(4)]
    rows += [(300, t, "user", f"same {t}", "x", "y") for t in range(300)]
    rows += [(301, None, None, None, None, None), (301, 0, "user", "é", None, None), (302, 0, "", "", None, None),
             (None, 0, "user", "nobody's", None, None)]
    return rows


@pytest.mark.parametrize("shard_turns", [40, 400, 100_000])
def test_nodes_equal_those_of_plain_lists(spark, conversations, shard_turns):
    ids = [*range(400, 403), 5]
    turns = spark.createDataFrame(conversations, SCHEMA)
    everyone = spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id bigint")
    assert found_trie(prefix_trie(turns, everyone, shard_turns)) == plain_trie(conversations, ids)


def test_no_conversation_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_parentheses_close_where_a_stack_closes_them():
    rng = random.Random(1)
    for n in (1, 2, 3, 50, 333):
        steps, opened, closed = [], [], {}
        stack, left = [], n
        while left or stack:
            if left and (not stack or rng.random() < 0.5):
                stack.append(len(steps))
                opened.append(len(steps))
                steps.append(1)
                left -= 1
            else:
                closed[stack.pop()] = len(steps)
                steps.append(-1)
        found = find_close(np.cumsum(steps), np.array(opened))
        assert found.tolist() == [closed[i] for i in opened]


def test_least_value_of_ranges():
    values = np.random.default_rng(2).integers(0, 100, 75)
    starts, ends = np.array([(i, j) for i in range(75) for j in range(i + 1, 76)]).T
    assert range_min(values, starts, ends - starts).tolist() == [values[i:j].min() for i, j in zip(starts, ends)]
