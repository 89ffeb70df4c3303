"""Links between artists, labels, releases and a collection, against plain Python over the odd tables."""

import re
from collections import defaultdict

import pytest
from catalogue_rows import data_dir

from groovelake.plans import collection, relations
from groovelake.plans.analytics import label_hierarchy_roots
from groovelake.plans.warehouse import build_artist_name_map, build_release_artists
from groovelake.plans.xml_jobs import release_xml_edges
from groovelake.sources.catalog import Catalogue

FOLDER = data_dir("odd")


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, FOLDER)


def norm(text):
    return re.sub(r"[\s ]+", " ", text or "").strip().lower()


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def links(spark):
    found = release_xml_edges(spark, FOLDER).where("entity_id is not null").collect()
    out = {"artist": defaultdict(set), "label": defaultdict(set)}
    for r in found:
        out[r.kind][r.entity_id].add(r.release_id)
    return out


def test_discography(spark, cat, links):
    aliases, groups = defaultdict(set), defaultdict(set)
    for r in cat.artist_aliases.collect():
        if None not in (r.artist_id, r.alias_id) and r.artist_id != r.alias_id:
            aliases[r.artist_id].add(r.alias_id)
            aliases[r.alias_id].add(r.artist_id)
    for r in cat.artist_memberships.collect():
        if None not in (r.member_id, r.group_id):
            groups[r.member_id].add(r.group_id)
    credits, want = links["artist"], set()
    for a in {*credits, *aliases, *groups}:
        own, by_alias = credits.get(a, set()), set().union(*(credits.get(x, set()) for x in aliases.get(a, ())))
        by_group = set().union(*(credits.get(g, set()) for x in {a, *aliases.get(a, ())} for g in groups.get(x, ())))
        if own | by_alias | by_group:
            want.add((a, len(own), len(by_alias), len(by_group), len(own | by_alias | by_group)))
    assert rows(relations.artist_discography(spark, FOLDER)) == want and any(w[2] and w[3] for w in want)


def test_label_families(spark, links):
    families = defaultdict(set)
    for r in label_hierarchy_roots(spark, FOLDER).collect():
        if r.root_label_id is not None:
            families[r.root_label_id].add(r.label_id)
    want = {(root, len(f), len(set().union(*(links["label"].get(x, set()) for x in f))), len(links["label"].get(root, set()))) for root, f in families.items()}
    assert rows(relations.label_family_catalogs(spark, FOLDER)) == want


def plain_roots(labels):
    parent = {}
    for r in labels.where("label_id is not null").collect():
        known = [p for p in (parent.get(r.label_id), r.parent_label_id) if p is not None]
        parent[r.label_id] = min(known, default=None)
    out = {}
    for label in parent:
        at, seen = label, set()
        while at is not None and at not in seen and parent[at] in parent and parent[at] != at:
            seen.add(at)
            at = parent[at]
        out[label] = None if at in seen else at
    return out


def test_label_moves(spark, cat, links):
    old, new = plain_roots(cat.record_labels), plain_roots(cat.record_labels_next)
    want = {(x, "added" if x not in old else "removed" if x not in new else "moved", old.get(x), new.get(x), len(links["label"].get(x, ())))
            for x in {*old, *new} if x not in old or x not in new or old[x] != new[x]}
    assert rows(relations.label_move_impact(spark, FOLDER)) == want and len(want) > 10


def test_names_resolve_to_one_artist(spark, cat):
    names, makers, masters = defaultdict(set), defaultdict(set), defaultdict(set)
    for name, artist in rows(build_artist_name_map(cat.artists)):
        names[name].add(artist)
    for r in cat.masters.collect():
        makers[r.master_id] |= {int(x) for x in re.split(",", r.master_artist_ids or "") if re.fullmatch(r"[0-9]+", x.strip())}
    for r in cat.releases.where("master_id is not null").collect():
        masters[r.release_id].add(r.master_id)
    want = set()
    for release, name in rows(build_release_artists(cat.releases)):
        ids = names.get(name, set())
        made = ids & set().union(*(makers.get(m, set()) for m in masters.get(release, ())))
        one = ids if len(ids) == 1 else made if len(made) == 1 else {None}
        method = ["unknown", "name"][len(ids)] if len(ids) < 2 else "master" if len(made) == 1 else "ambiguous"
        want.add((release, name, len(ids), min(one), method))
    assert rows(relations.release_artist_resolution(spark, FOLDER)) == want
    assert {w[4] for w in want} == {"unknown", "name", "master", "ambiguous"}


def test_collection_repairs_and_gaps(spark, cat):
    releases, entries = cat.releases.where("release_id is not null").collect(), cat.collection_entries.collect()
    alike, masters = defaultdict(set), defaultdict(set)
    key = lambda r: (norm(r.title), norm(r.artists), norm(r.labels))
    for r in releases:
        alike[key(r)].add(r.release_id)
        masters[r.release_id] |= {r.master_id} - {None}
    want = {e.instance_id: (e.release_id, sorted(alike.get(key(e), ())) if all(key(e)) else []) for e in entries if e.release_id not in masters}
    found = {r.instance_id: (r.old_release_id, r.candidate_ids) for r in collection.collection_relink(spark, FOLDER).collect()}
    assert found == want and any(c for _, c in want.values())
    owned, works = {e.release_id for e in entries}, defaultdict(lambda: (set(), set()))
    for release, artist in rows(build_release_artists(cat.releases)):
        for work in masters[release] or {("release", release)}:
            works[artist][0].add(work)
            if release in owned:
                works[artist][1].add(work)
    assert rows(collection.collection_artist_gaps(spark, FOLDER)) == {(a, len(every), len(mine)) for a, (every, mine) in works.items() if mine}
