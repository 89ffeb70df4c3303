"""Secrets and personal identifiers against plain regular expressions. All values are made up for the tests."""

import random
import re
from collections import defaultdict

from corpora import frame

from groovelake.llm import personal_data
from groovelake.llm.personal_data import find_personal_data
from groovelake.llm.secrets import find_secrets

KEY = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"
TEXTS = [
    None, "", f'é😀 token = "{KEY}"', "secret: token: abcdefgh12", "PassWord=abcdefgh apikey='12345678'", "AKIA" + "Z9" * 7 + " AKIAshort",
    "1.2.3.4.5.6.7.8 999.1.1.1 000255.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999. x@y.z_q@w.org a@b a.b@c.d.e",
    "1" * 20_000, "a" * 20_000 + "@" + "b." * 10_000, "x@y.zz " * 600,
]


def base(spans):
    return [(s.kind, s.start, s.stop) for s in spans]


def test_secrets_match_plain_expressions(spark):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS)]
    got = {r.doc_id: base(r.base) for r in find_secrets(frame(spark, rows, "doc_id long, text string, source string")).collect()}
    name = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    for i, text in enumerate(TEXTS):
        want = [(m.start(), 0, "assign", m.end()) for m in re.finditer(name, text or "") if len(m[1]) >= 8]
        want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        assert got[i] == [(kind, a, b) for a, _, kind, b in sorted(want)]


def test_opaque_strings_count_as_secret_only_with_one_owner(spark):
    own, copied = "Zk39xQpL0aRt77VbNm21", "Example00Example00Ex1"
    rows = [(1, f"key {own} here", "a"), (2, f"see {copied}", "a"), (3, f"see {copied}", "b"), (4, f"{own}", "a"), (None, "none", None)]
    got = {r.doc_id: r for r in find_secrets(frame(spark, rows, "doc_id long, text string, source string"), max_owners=1).collect()}
    assert base(got[1].added) == [("opaque", 4, 24)] and len(got[4].added) == 1
    assert not got[2].added and (got[2].n_live, got[2].n_copied) == (0, 1) and got[None].n_live == 0


def test_only_widely_spread_strings_count_as_copied(spark):
    leaked, example, shown = "Qw81mNcT5yLp30RsKd64", "Sample11Sample11Sam1", "Public22Public22Pub2"
    rows = [(1, f"key {leaked}", "a"), (2, f"key {leaked} token={KEY}", "b")]
    rows += [(100 + i, f"see {example}", "a") for i in range(40)] + [(200 + i, f"see {shown}", f"s{i}") for i in range(8)]
    got = {r.doc_id: r for r in find_secrets(frame(spark, rows, "doc_id long, text string, source string")).collect()}
    assert base(got[1].added) == base(got[2].added) == [("opaque", 4, 24)]
    # The other value is found twice, as an assigned one and as a hexadecimal number.
    assert [(s.owners, s.repositories) for s in got[2].spread] == [(2, 2), (1, 1), (1, 1)]
    assert all(not got[i].added and (got[i].n_live, got[i].n_copied) == (0, 1) for i in (100, 139, 200, 207))


def test_personal_data_match_plain_expressions(spark):
    got = {r.doc_id: base(r.base) for r in find_personal_data(frame(spark, list(enumerate(TEXTS)))).collect()}

    def luhn(text):
        digits = [int(c) for c in text if c.isdigit()][::-1]
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    for i, text in enumerate(TEXTS):
        if i == 10:  # the plain e-mail expression takes quadratic time on it
            assert got[i] == [("email", 0, 40_000)]
            continue
        text = text or ""
        want = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), 1, "ip", m.end()) for m in re.finditer(r"\d+\.\d+\.\d+\.\d+", text) if all(int(p) < 256 for p in m[0].split("."))]
        want += [(m.start(), 2, "card", m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if luhn(m[0])]
        want += [(m.start(), 3, "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert got[i] == [(kind, a, b) for a, _, kind, b in sorted(want)], i


def test_contexts_of_known_identifiers_reveal_new_ones(spark):
    rows = [(i, f"please call me +1 555 010 {1000 + i} today") for i in range(40)] + [(99, "please call me EXT-4711 today"), (98, "room EXT-4712 today")]
    got = {r.doc_id: r for r in find_personal_data(frame(spark, rows)).collect()}
    assert base(got[99].added) == [("identifier", 15, 23)] and not got[98].added


def test_patterns_reveal_spaced_numbers_and_names(spark):
    hidden = {90: "555 010 1234", 91: "JohnDoe", 92: "Jo Doe", 93: "jo.doe", 94: "7", 95: "Zoë"}
    rows = [(i, f"Please call me +1 555 010 {1000 + i} today") for i in range(80)] + [(i, f"Call me. Please call me {v}, Bob") for i, v in hidden.items()]
    rows += [(200, "Please call me later or +1 (555) - 010 - 7777 - 1"), (201, None), (202, "")]
    got = {r.doc_id: r for r in find_personal_data(frame(spark, rows)).collect()}
    assert {i: [s.value for s in got[i].added] for i in hidden} == {i: [v] for i, v in hidden.items()}
    assert not got[200].added and base(got[200].base) == [("phone", 24, 49)] and not got[201].added and not got[202].added


def test_a_pattern_that_mostly_introduces_other_words_reveals_nothing(spark):
    rows = [(i, f"see you +1 555 010 {1000 + i} today") for i in range(9)] + [(100 + i, f"see you {'ABCDEFGH'[i]}ville today") for i in range(8)]
    assert not any(r.added for r in find_personal_data(frame(spark, rows)).collect())
    assert find_personal_data(frame(spark, [])).count() == 0


def test_scores_spread_as_in_a_plain_loop_and_weak_ones_are_not_followed_to_the_end(spark, monkeypatch):
    chance, edges = random.Random(11), set()
    # Made-up addresses and names. Patterns 0 to 5 introduce mostly addresses, the next ones names of these, the last ones anything.
    for pattern in range(40):
        group = pattern // 6
        for _ in range(12 if group < 4 else 40):
            name = f"N{'abcdefgh'[min(group, 4)]}{'abcdefghijklmnopqrst'[chance.randrange(20)]}" if group < 4 else f"Z{chance.choice('abcdefghij')}{chance.choice('abcdefghij')}"
            earlier = f"N{'abcdefgh'[max(group - 1, 0)]}{'abcdefghijklmnopqrst'[chance.randrange(20)]}"
            address = f"10.0.0.{chance.randrange(200)}"
            edges.add((pattern, address if chance.random() < (0.93, 0.3, 0.02, 0.0, 0.1, 0.1, 0.1)[group] else earlier if chance.random() < 0.9 and group < 4 else name))
    values_of, patterns_of = defaultdict(set), defaultdict(set)
    for pattern, value in edges:
        values_of[pattern].add(value)
        patterns_of[value].add(pattern)
    scores = {}
    for _ in range(3):
        support = {p: sum(1.0 if v[0] == "1" else scores.get(v, 0.0) for v in vs) for p, vs in values_of.items()}
        trust = {p: s / len(values_of[p]) for p, s in support.items() if s >= 3}
        scores = {v: max(trust.get(p, 0.0) for p in ps) for v, ps in patterns_of.items()}
    want = {v for v, score in scores.items() if score >= 0.7 and v[0] != "1"}

    written, write = [], personal_data.materialise

    def counted(df, purpose):
        table = write(df, purpose)
        written.extend([table.count()] if purpose == "personal-values" else [])
        return table

    monkeypatch.setattr(personal_data, "materialise", counted)
    rows = [(i, f"the word{p} is {v} today") for i, (p, v) in enumerate(sorted(edges))]
    got = {s.value for r in find_personal_data(frame(spark, rows), confidence=0.7).collect() for s in r.added}
    assert got == want and want
    # More values are trusted in each round, but only those that can still matter are looked up.
    assert max(written[1:]) < written[0]
