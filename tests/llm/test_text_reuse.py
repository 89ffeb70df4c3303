"""Phrase search, repeated passages, line chunks and near duplicates against plain versions."""

import random
import re

from corpora import frame, prose
from pyspark.sql import functions as F

from groovelake.llm.batches import likely_matches, looked_up
from groovelake.llm.line_chunks import drop_repeated_chunks, line_chunks
from groovelake.llm.near_duplicates import near_duplicate_classes
from groovelake.llm.phrases import build_index, contamination, search
from groovelake.llm.repeated_passages import drop_repeated_passages


def corpus():
    shared, long_ = prose(1, 60), prose(2, 4000)
    return [
        (1, prose(3, 100)), (2, prose(4, 50) + " " + shared), (3, shared + "\n" + prose(5, 40)), (4, None), (5, ""), (6, "word"),
        (7, "again " * 70), (8, prose(3, 100)), (9, long_), (10, long_[:9000] + " " + prose(6, 30)), (11, " \t\n"), (None, prose(7, 30)),
        (12, "é ü x " * 15), (12, "é ü x " * 15),
    ]


def without_repeats(rows, window=20):
    seen, out = {}, []
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), (doc_id, i)) != (doc_id, i):
                gone[i:i + window] = [True] * window
        out.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return out


def test_repeated_passages_match_a_plain_scan(spark):
    rows = corpus()
    got = {tuple(r) for r in drop_repeated_passages(frame(spark, rows)).collect()}
    assert got == set(without_repeats(rows))


def test_repeated_passages_of_an_empty_table(spark):
    assert drop_repeated_passages(frame(spark, [])).count() == 0


def test_contamination_matches_a_plain_scan(spark):
    rows = corpus()
    items = [("a", rows[2][1]), ("b", "word"), ("c", None), ("d", "Again, AGAIN"), ("e", prose(99, 40))]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    want = []
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for phrase, ids in windows.items():
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i:i + len(phrase)]) == phrase:
                    found |= ids
                    hit.update(range(i, i + len(phrase)))
        want.append((doc_id, len(own), len(hit), len(found), bool(hit)))
    got = contamination(frame(spark, rows), frame(spark, items, "item_id string, text string"))
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated)) for r in got.collect())


def test_near_matches_stay_within_a_document(spark):
    docs = frame(spark, [(1, "red fox and a blue bird"), (2, "red"), (3, "blue fox"), (4, "red " + "x " * 50 + "blue fox")])
    found = search(build_index(docs.coalesce(1)), frame(spark, [("q", "blue red fox")], "item_id string, text string"), reach=6)
    assert {(r.doc, r.kind) for r in found.collect()} == {(0, "near")}


def test_reordered_items_are_near_but_do_not_contaminate(spark):
    item = "where does the tall grey heron stand when winter rivers freeze over"
    moved = "when winter rivers freeze over where does the tall grey heron stand"
    docs = frame(spark, [(1, "so " + moved), (2, item), (3, moved.replace("heron", "stork")), (4, "where " * 200 + moved[6:30]), (5, None)])
    got = {r.doc_id: r for r in contamination(docs, frame(spark, [("q", item), ("short", "rivers winter")], "item_id string, text string")).collect()}
    assert {i: (r.contaminated, r.n_items, r.near_items) for i, r in got.items()} == {
        1: (False, 0, ["q"]), 2: (True, 1, []), 3: (False, 0, []), 4: (False, 0, []), 5: (False, 0, [])}
    assert contamination(docs.where("doc_id < 0"), frame(spark, [], "item_id string, text string")).count() == 0


def test_few_rows_without_a_match_reach_a_join(spark):
    rows, table = spark.range(-3000, 30_000).selectExpr("nullif(id, 7) as k"), spark.range(0, 30_000, 3).selectExpr("id as k", "-id as v")
    likely = {r.k for r in likely_matches(rows, "k", table).collect()}
    assert likely >= set(range(0, 30_000, 3)) and len(likely) < 10_100
    assert {r.k for r in likely_matches(rows, "k", table, "left_anti").collect()} == {*range(-3000, 30_000), None} - {7} - likely
    assert sorted(looked_up(rows, table, "k").collect()) == [(k, -k) for k in range(0, 30_000, 3)]
    assert {tuple(r) for r in looked_up(rows, table, "k", "left").collect()} == {tuple(r) for r in rows.join(table, "k", "left").collect()}


def test_line_chunks_do_not_depend_on_their_place(spark):
    text = prose(14, 1200)
    rows = [(1, text), (2, "one more\n" + text + "\nlast"), (3, "\n\nalone\n"), (4, "a\n\nb"), (5, ""), (6, None), (7, "x\n" * 9)]
    got = {r.doc_id: r.chunks for r in frame(spark, rows).select("doc_id", line_chunks(F.col("text")).alias("chunks")).collect()}
    assert "\n".join(c.body for c in got[1]) == text and all(c.last > c.first for c in got[1])
    assert len(got[1]) > 20 and {c.body for c in got[1][1:-1]} <= {c.body for c in got[2]}
    assert [c.body for c in got[4]] == ["a\n\nb"] and [len(got[i] or []) for i in (3, 5, 6, 7)] == [0, 0, 0, 1]


def test_repeated_lines_match_a_plain_scan(spark):
    lines = prose(15, 1200).split("\n")
    chance = random.Random(16)
    rows = [(None, "\n".join(lines[:9])), (-1, None), (-2, "")]
    for i in range(60):
        parts = [lines[a:a + chance.randint(1, 12)] for a in chance.choices(range(90), k=4)]
        rows.append((i, "\n".join(line for part in parts for line in [*part, *chance.choice([[], [""], [f"own {i}"]])])))
    rows += [rows[7], (100, "\n".join(lines * 30))]
    seen, want = {}, set()
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        own = text.split("\n") if text is not None else []
        filled, gone = [i for i, line in enumerate(own) if line.strip()], set()
        for a, b in zip(filled, filled[1:]):
            first = seen.setdefault(tuple(own[a:b + 1]), (doc_id, a, b))
            if first != (doc_id, a, b):
                gone |= set(range(max(a, first[2] + 1) if first[0] == doc_id else a, b + 1))
        want.add((doc_id, None if text is None else "\n".join(line for i, line in enumerate(own) if i not in gone), len(own), len(gone)))
    assert {tuple(r) for r in drop_repeated_chunks(frame(spark, rows)).collect()} == want
    assert drop_repeated_chunks(frame(spark, [])).count() == 0


def test_repeated_chunks_go_and_single_lines_stay(spark):
    passage = prose(11, 240)
    rows = [(1, prose(12, 60) + "\n" + passage + "\nend"), (2, "start\n" + passage + "\n" + prose(13, 60)), (3, "end"), (4, None), (5, ""), (6, "end"), (None, "a\nb")]
    docs = frame(spark, [(i, t, "kept") for i, t in rows], "doc_id long, text string, n_lines string")
    got = {r.doc_id: r for r in drop_repeated_chunks(docs).collect()}
    assert got[1].n_removed == 0 and got[1].text == rows[0][1]
    assert got[2].n_removed >= 10 and got[2].n_lines - got[2].n_removed == len(got[2].text.split("\n"))
    assert got[2].text.startswith("start") and got[2].text.endswith(rows[1][1][-40:])
    assert [got[i].text for i in (3, 4, 5, 6)] == ["end", None, "", "end"]
    assert (got[4].n_lines, got[5].n_lines) == (0, 1)


def test_repeated_passages_of_few_lines_go_whole(spark):
    rows = []
    for i in range(30):
        lines = prose(200 + i, 24 + 12 * (i % 4)).split("\n")
        rows += [(2 * i, "\n".join([f"a{i}", *lines, f"b{i}"])), (2 * i + 1, "\n".join([f"c{i}", *lines, f"d{i}"]))]
    rows += [(100, "x\nx\nx\nx"), (101, "p\n\n\nq"), (102, "r\n\n\ns"), (103, "t\np\n\n\nq")]
    got = {r.doc_id: r.text for r in drop_repeated_chunks(frame(spark, rows)).collect()}
    assert all(got[2 * i] == rows[2 * i][1] and got[2 * i + 1] == f"c{i}\nd{i}" for i in range(30))
    assert [got[i] for i in range(100, 104)] == ["x\nx", "p\n\n\nq", "r\n\n\ns", "t"]


def test_near_duplicates_share_a_class(spark):
    base = prose(21, 300).split(" ")
    near = [(100 + i, " ".join(base[:10 * i] + [f"new{i}"] + base[10 * i + 1:])) for i in range(12)]
    rows = [(1, " ".join(base)), (2, " ".join(base)), *near, (3, prose(22, 300)), (4, None), (5, ""), (6, ""), (7, "two words"), (8, "two words"), (None, "two words")]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame(spark, rows)).collect()}
    assert {got[i] for i, _ in [*rows[:2], *near]} == {1}
    assert [got[i] for i in (3, 4, 5, 6, 7, 8, None)] == [3, 4, 5, 6, 7, 7, None]
    assert near_duplicate_classes(frame(spark, [])).count() == 0


def test_documents_alike_only_through_a_late_centre_share_a_class(spark):
    centre = [f"{word}{i}" for i, word in enumerate(prose(31, 400).split())]
    rows = [(1000, " ".join(centre))]
    for i in range(60):
        words = list(centre)
        for k in range(4):
            words[i + 100 * k] = f"other{i}x{k}"
        rows.append((i, " ".join(words)))
    got = near_duplicate_classes(frame(spark, rows)).collect()
    assert {r.class_id for r in got} == {0}


def test_a_linked_pair_among_many_documents_almost_alike_shares_a_class(spark):
    """Each document has one partner above the threshold and many others just below it, some of which look nearer by their samples."""
    page = [f"{word}{i}" for i, word in enumerate(prose(41, 1200).split())]
    rows = []
    for i in range(80):
        words = list(page)
        for place, new in ((2 * i, f"own{i}x"), (2 * i + 1, f"own{i}y"), (160 + i // 2, f"pair{i // 2}")):
            words[6 * place + 2] = new
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame(spark, rows), similarity=0.945).collect()}
    assert got == {i: i - i % 2 for i in range(80)}
