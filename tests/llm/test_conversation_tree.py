"""The tree of shared openings against a plain version that looks at every opening of every conversation."""

import hashlib
import math
import random
import zlib

from corpora import frame

from groovelake.llm.conversation_tree import conversation_turns, opening_tree, with_shared_openings

COLUMNS = "conv_id long, turn long, role string, text string"


def rebuilt(rows):
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    out = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = own.get(c - int(math.fmod(c, 100)), [])[:h] + turns[h:]
    return out


def plain_tree(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        child = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:len(n)] == n]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(child(node)),
                    sum(not child(n) for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_chats(seed, conversations, longest):
    """Made-up turns of few words, so that many openings are shared."""
    chance = random.Random(seed)
    rows = []
    for c in range(conversations):
        for turn in range(chance.randint(1, longest)):
            rows.append((c * 7, turn, chance.choice(["user", "assistant"]), chance.choice(["hi", "yes 😀", "é"])))
    return rows


def tree(spark, rows, **options):
    found = opening_tree(with_shared_openings(conversation_turns(frame(spark, rows, COLUMNS))), **options).collect()
    return sorted((tuple(r) for r in found), key=str)


def test_tree_matches_plain_version(spark):
    rows = made_up_chats(1, 90, 7)
    assert tree(spark, rows) == plain_tree(rebuilt(rows))


def test_long_copies_and_odd_rows(spark):
    long = [(c, turn, "user", str(turn if turn < 25 or c < 1003 else c)) for c in range(1000, 1006) for turn in range(30)]
    odd = [(5, None, None, None), (5, None, "user", None), (5, 1, "user", "a"), (5, 1, "user", "a"), (5, 1, "assistant", "b"), (-3, 0, "user", "x"), (205, 0, "user", "y")]
    rows = made_up_chats(2, 40, 6) + long + odd
    assert tree(spark, rows, levels=2) == plain_tree(rebuilt(rows))


def test_no_conversations(spark):
    assert tree(spark, []) == [] and tree(spark, [(None, 1, "user", "a")]) == []
