"""The tree of shared conversation starts compared with one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from visitlens.llm import trees

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain(conversations):
    """Rows of the tree for lists of (role, text) by conversation id."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)

    def below(node):
        leaves, size = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, size = leaves + more[0], size + more[1]
        return leaves, size

    return sorted(
        (
            min(found), len(node), min(members[node[:-1]]) if node else -1, len(found), len(children[node]), *below(node),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, found in list(members.items())
    )


def rows(spark, turns, ids=None):
    # The turns are made up for the test.
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node int, depth string")
    all_ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = trees.summarized_tree(df.repartition(5), all_ids).select(*COLUMNS).collect()
    return sorted(tuple(-1 if x is None else x for x in row) for row in found)


def test_tree_equals_plain_version(spark):
    rng = random.Random(4)
    conversations, turns = {}, []
    for conv_id in rng.sample(range(2000), 300):
        length = rng.choice([1, 1, 2, 3, 5, 9])
        said = [(rng.choice(["user", "bot", ""]), rng.choice(["", "é", "hello there"])) for _ in range(length)]
        conversations[conv_id] = said
        turns += [(conv_id, i or None, role or None, text or None, 1, "x") for i, (role, text) in enumerate(said)]
    assert rows(spark, turns) == plain(conversations)
    copies = {i: [("user", "the same question")] * 3 for i in range(3000, 3400)}
    turns += [(i, t, *turn, 1, "x") for i, said in copies.items() for t, turn in enumerate(said)]
    turnless = {i: [] for i in (5000, 5001)}
    turns.append((None, 1, "user", "nobody's", 1, "x"))
    everyone = conversations | copies | turnless
    assert rows(spark, turns, [*everyone, None, 5000]) == plain(everyone)


def test_long_conversation_and_role_borders(spark):
    said = {1: [("a", "x" * 70000)] * 2500, 2: [("a", "x" * 70000)] * 2400, 3: [("ab", "c")], 4: [("a", "bc")]}
    turns = [(c, t, role, text[:9], 1, "x") for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    found = rows(spark, turns)
    assert len(found) == 1 + 2500 + 2 and found[0][:6] == (1, 0, -1, 4, 3, 3)
    assert sum(1 for row in found if row[3] == 2) == 2400
    assert found[0][6] == 2400 * 9


def test_no_conversations(spark):
    assert rows(spark, []) == []
    assert rows(spark, [], [7]) == plain({7: []})


def test_repeated_turns_count_each_time(spark):
    found = rows(spark, [(1, 1, "u", "a", 1, "x")] * 2 + [(2, 1, "u", "a", 1, "x")])
    assert found == plain({1: [("u", "a")] * 2, 2: [("u", "a")]})
