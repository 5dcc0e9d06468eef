"""The conversation trie against one built in Python."""

import hashlib
import random

from wordloom.llm.prefix_trie import trie_report


def brute_force(conversations):
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    saved = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in members.items()}
    children, leaves, total = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for depth in range(len(node) + 1):
            total[node[:depth]] += saved[node]
            leaves[node[:depth]] += not children[node]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], total[n],
         digest(c for c in m if len(conversations[c]) == len(n)))
        for n, m in members.items()
    )


def report(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int, depth string")
    known = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = trie_report(turns.repartition(7), known).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in found)


def test_trie_matches_python(spark):
    rng = random.Random(2)
    said = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "yes", "no", "a\nb"]))
    long = [said() for _ in range(700)]
    conversations = {i: [said() for _ in range(rng.randrange(4))] for i in rng.sample(range(10**6), 400)}
    # Deep ones that leave a common line at different places, near the edges of bands too.
    for i, depth in enumerate([0, 1, 15, 16, 17, 31, 32, 33, 255, 256, 257, 500, 700, 700]):
        conversations[10**7 + i] = long[:depth] + [said() for _ in range(rng.randrange(20))]
    rows = [(c, n, r or None, t or None, 0, "x") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    # A missing number comes first.
    rows = [(c, None if n == 0 and c % 2 else n, *rest) for c, n, *rest in rows]
    rng.shuffle(rows)
    assert report(spark, rows, conversations) == brute_force(conversations)


def test_repeated_turns_missing_ids_and_no_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a")]
    got = report(spark, [(*r, 0, "") for r in rows])
    assert [r[:7] for r in got] == [(1, 0, -1, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)]
    assert report(spark, []) == []
