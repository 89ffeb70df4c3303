"""The default audit suite over a catalogue run: keys, blanks, repeats and references.

Every job takes a SparkSession and a run folder and returns a small DataFrame. Scalar metrics
over one table are fused into one aggregate, so each job scans each table once and reads only
the columns it needs (the typed scan lets Catalyst prune the rest). Reference checks go through
``operators.integrity``, which never shuffles NULL keys and collapses hot keys before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.text import blank
from groovelake.operators import integrity as I
from groovelake.operators import profile as P
from groovelake.operators import sampling as S
from groovelake.plans import sql_text as q
from groovelake.plans import warehouse as W
from groovelake.sources.catalog import Catalogue


# ---- artists -----------------------------------------------------------------------------

def artists_key_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows, distinct artist ids and NULL artist ids."""
    return P.key_profile(Catalogue(spark, run_dir).artists, "artist_id")


ARTISTS_KEY_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT artist_id) AS BIGINT) AS distinct_ids,
       {q.cnt('artist_id IS NULL')} AS null_ids
FROM artists
"""


def artists_blank_names(spark: SparkSession, run_dir: str) -> DataFrame:
    """Artists whose name is missing or blank."""
    return P.fused(Catalogue(spark, run_dir).artists, {"empty_names": P.m_blanks("name")})


ARTISTS_BLANK_NAMES_SQL = f"SELECT {q.cnt(q.blank('name'))} AS empty_names FROM artists"


def artists_blank_name_rows(spark: SparkSession, run_dir: str, n: int = 50) -> DataFrame:
    """Up to n artist rows with a missing or blank name, for inspection."""
    return S.blank_rows(Catalogue(spark, run_dir).artists, "name", ["artist_id", "name"], n)


# ---- aliases -----------------------------------------------------------------------------

def aliases_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """Alias edges: rows, NULL owners, NULL alias ids and blank alias names."""
    return P.fused(Catalogue(spark, run_dir).artist_aliases, {
        "rows": P.m_rows(),
        "null_artist_id": P.m_nulls("artist_id"),
        "null_alias_id": P.m_nulls("alias_id"),
        "empty_alias_name": P.m_blanks("alias_name"),
    })


ALIASES_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, {q.cnt('artist_id IS NULL')} AS null_artist_id,
       {q.cnt('alias_id IS NULL')} AS null_alias_id, {q.cnt(q.blank('alias_name'))} AS empty_alias_name
FROM artist_aliases
"""


def alias_owner_orphans(spark: SparkSession, run_dir: str) -> DataFrame:
    """Alias rows whose non-NULL owner id is missing from artists (the strong reference)."""
    cat = Catalogue(spark, run_dir)
    return I.orphans_nullable(cat.artist_aliases, "artist_id", cat.artists, "artist_id",
                              name="orphan_artist_id_rows")


ALIAS_OWNER_ORPHANS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS orphan_artist_id_rows
FROM artist_aliases a
WHERE a.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists r WHERE r.artist_id = a.artist_id)
"""


def alias_target_orphans(spark: SparkSession, run_dir: str) -> DataFrame:
    """Alias rows whose alias id is no artist, and how many distinct such ids there are."""
    cat = Catalogue(spark, run_dir)
    return I.orphan_profile(cat.artist_aliases, "alias_id", cat.artists, "artist_id",
                            names=("orphan_alias_rows", "orphan_distinct_alias_ids"))


ALIAS_TARGET_ORPHANS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS orphan_alias_rows,
       CAST(count(DISTINCT alias_id) AS BIGINT) AS orphan_distinct_alias_ids
FROM artist_aliases a
WHERE a.alias_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists r WHERE r.artist_id = a.alias_id)
"""


def top_alias_orphans(spark: SparkSession, run_dir: str, k: int = 25) -> DataFrame:
    """The k missing alias ids most alias rows point at, with their names and owners."""
    cat = Catalogue(spark, run_dir)
    return I.top_orphans(
        cat.artist_aliases, "alias_id", cat.artists, "artist_id", "alias_name", "artist_id", k,
        names=("n_rows", "alias_names_sample", "artist_ids_sample"),
    )


def alias_incomplete_edges(spark: SparkSession, run_dir: str) -> DataFrame:
    """Alias edges missing either endpoint, each counted once."""
    return P.incomplete_edges(Catalogue(spark, run_dir).artist_aliases, ["artist_id", "alias_id"])


ALIAS_INCOMPLETE_EDGES_SQL = f"""
SELECT {q.cnt('artist_id IS NULL OR alias_id IS NULL')} AS edges_with_missing_id FROM artist_aliases
"""


# ---- memberships -------------------------------------------------------------------------

def memberships_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """Membership edges: rows and NULL group or member ids."""
    return P.fused(Catalogue(spark, run_dir).artist_memberships, {
        "rows": P.m_rows(), "null_group_id": P.m_nulls("group_id"), "null_member_id": P.m_nulls("member_id"),
    })


MEMBERSHIPS_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, {q.cnt('group_id IS NULL')} AS null_group_id,
       {q.cnt('member_id IS NULL')} AS null_member_id
FROM artist_memberships
"""


def membership_member_orphans(spark: SparkSession, run_dir: str) -> DataFrame:
    """Membership rows whose member is not a known artist, NULL members included."""
    cat = Catalogue(spark, run_dir)
    return I.orphans_required(cat.artist_memberships, "member_id", cat.artists, "artist_id",
                              name="orphan_member_ids")


MEMBERSHIP_MEMBER_ORPHANS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS orphan_member_ids
FROM artist_memberships m LEFT JOIN (SELECT DISTINCT artist_id FROM artists) a ON m.member_id = a.artist_id
WHERE a.artist_id IS NULL
"""


def membership_group_orphans(spark: SparkSession, run_dir: str) -> DataFrame:
    """Membership rows whose group is not a known artist, NULL groups included."""
    cat = Catalogue(spark, run_dir)
    return I.orphans_required(cat.artist_memberships, "group_id", cat.artists, "artist_id",
                              name="orphan_group_ids")


MEMBERSHIP_GROUP_ORPHANS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS orphan_group_ids
FROM artist_memberships m LEFT JOIN (SELECT DISTINCT artist_id FROM artists) a ON m.group_id = a.artist_id
WHERE a.artist_id IS NULL
"""


def membership_duplicate_ratio(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows, distinct (group, member) pairs with NULL as a value, and rows per pair."""
    return P.duplicate_ratio(Catalogue(spark, run_dir).artist_memberships, ["group_id", "member_id"])


MEMBERSHIP_DUPLICATE_RATIO_SQL = """
SELECT rows, pairs AS distinct_pairs, CAST(rows AS DOUBLE) / nullif(pairs, 0) AS dup_ratio
FROM (SELECT CAST(count(*) AS BIGINT) AS rows,
             CAST(count(DISTINCT (group_id, member_id)) AS BIGINT) AS pairs
      FROM artist_memberships)
"""


def memberships_dedup(spark: SparkSession, run_dir: str) -> DataFrame:
    """Memberships without exact repeated rows; two spellings of one id pair stay two rows."""
    return P.distinct_view(Catalogue(spark, run_dir).artist_memberships,
                           ["group_id", "group_name", "member_id", "member_name"])


MEMBERSHIPS_DEDUP_SQL = "SELECT DISTINCT group_id, group_name, member_id, member_name FROM artist_memberships"


# ---- labels ------------------------------------------------------------------------------

def labels_key_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows, distinct label ids and NULL label ids."""
    return P.key_profile(Catalogue(spark, run_dir).record_labels, "label_id",
                         names=("rows", "distinct_ids", "null_label_id"))


LABELS_KEY_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT label_id) AS BIGINT) AS distinct_ids,
       {q.cnt('label_id IS NULL')} AS null_label_id
FROM record_labels
"""


def label_duplicate_distribution(spark: SparkSession, run_dir: str) -> DataFrame:
    """Repeated label ids (NULL one group) and the largest repeat."""
    return P.duplicate_distribution(Catalogue(spark, run_dir).record_labels, ["label_id"],
                                    names=("duplicate_label_ids", "max_dupes"))


LABEL_DUPLICATE_DISTRIBUTION_SQL = f"""
SELECT {q.cnt('n > 1')} AS duplicate_label_ids, CAST(max(n) FILTER (WHERE n > 1) AS BIGINT) AS max_dupes
FROM (SELECT label_id, count(*) AS n FROM record_labels GROUP BY label_id)
"""


def label_presence_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """Labels with a parent and with a non-blank sublabel list."""
    prof = P.presence_profile(Catalogue(spark, run_dir).record_labels, ["parent_label_id"], ["sublabel_ids_csv"])
    return prof.select("rows", F.col("with_parent_label_id").alias("with_parent"),
                       F.col("with_sublabel_ids_csv").alias("with_sublabels"))


LABEL_PRESENCE_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, {q.cnt('parent_label_id IS NOT NULL')} AS with_parent,
       {q.cnt('NOT ' + q.blank('sublabel_ids_csv'))} AS with_sublabels
FROM record_labels
"""


def broken_parent_labels(spark: SparkSession, run_dir: str) -> DataFrame:
    """Distinct parent label ids that are no label."""
    return I.broken_parents(Catalogue(spark, run_dir).record_labels, "label_id", "parent_label_id")


BROKEN_PARENT_LABELS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS broken_parent_refs
FROM (SELECT DISTINCT parent_label_id AS p FROM record_labels WHERE parent_label_id IS NOT NULL) d
WHERE NOT EXISTS (SELECT 1 FROM record_labels l WHERE l.label_id = d.p)
"""


def labels_with_parent_preview(spark: SparkSession, run_dir: str, n: int = 25) -> DataFrame:
    """Up to n labels that have a parent, for a spot check."""
    return S.present_rows(Catalogue(spark, run_dir).record_labels, "parent_label_id",
                          ["label_id", "name", "parent_label_id", "parent_label_name"], n)


# ---- masters -----------------------------------------------------------------------------

def masters_key_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows, distinct master ids and NULL master ids."""
    return P.key_profile(Catalogue(spark, run_dir).masters, "master_id",
                         names=("rows", "distinct_ids", "null_master_id"))


MASTERS_KEY_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT master_id) AS BIGINT) AS distinct_ids,
       {q.cnt('master_id IS NULL')} AS null_master_id
FROM masters
"""


def masters_duplicate_ids(spark: SparkSession, run_dir: str) -> DataFrame:
    """Master ids (NULL one group) occurring in more than one row."""
    return P.duplicate_keys(Catalogue(spark, run_dir).masters, ["master_id"], name="duplicate_master_ids")


MASTERS_DUPLICATE_IDS_SQL = f"""
SELECT {q.cnt('n > 1')} AS duplicate_master_ids
FROM (SELECT master_id, count(*) AS n FROM masters GROUP BY master_id)
"""


def masters_field_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """Blank titles, missing main releases and non-positive main release ids."""
    return P.fused(Catalogue(spark, run_dir).masters, {
        "empty_titles": P.m_blanks("title"),
        "null_main_release_id": P.m_nulls("main_release_id"),
        "non_positive_main_release_id": P.m_invalid("main_release_id", lambda c: c <= 0),
    })


MASTERS_FIELD_PROFILE_SQL = f"""
SELECT {q.cnt(q.blank('title'))} AS empty_titles, {q.cnt('main_release_id IS NULL')} AS null_main_release_id,
       {q.cnt('main_release_id <= 0')} AS non_positive_main_release_id
FROM masters
"""


def master_main_release_orphans(spark: SparkSession, run_dir: str) -> DataFrame:
    """Masters whose non-NULL main release id is no release."""
    cat = Catalogue(spark, run_dir)
    return I.orphans_nullable(cat.masters, "main_release_id", cat.releases, "release_id",
                              name="orphan_masters")


MASTER_MAIN_RELEASE_ORPHANS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS orphan_masters
FROM masters m
WHERE m.main_release_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM releases r WHERE r.release_id = m.main_release_id)
"""


def masters_year_sample(spark: SparkSession, run_dir: str, lo: int = 1995, hi: int = 2005,
                        n: int = 10, seed: int | None = None) -> DataFrame:
    """n random masters from an inclusive range of years, for a human sanity check."""
    return S.range_sample(Catalogue(spark, run_dir).masters, "year", lo, hi,
                          ["master_id", "title", "year", "master_artists"], n, seed)


# ---- releases ----------------------------------------------------------------------------

def releases_key_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows, distinct and NULL release ids, blank titles and blank artists."""
    return P.fused(Catalogue(spark, run_dir).releases, {
        "rows": P.m_rows(), "distinct_ids": P.m_distinct("release_id"),
        "null_release_id": P.m_nulls("release_id"), "empty_title": P.m_blanks("title"),
        "empty_artists": P.m_blanks("artists"),
    })


RELEASES_KEY_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT release_id) AS BIGINT) AS distinct_ids,
       {q.cnt('release_id IS NULL')} AS null_release_id, {q.cnt(q.blank('title'))} AS empty_title,
       {q.cnt(q.blank('artists'))} AS empty_artists
FROM releases
"""


def releases_duplicate_ids(spark: SparkSession, run_dir: str) -> DataFrame:
    """Release ids (NULL one group) occurring in more than one row."""
    return P.duplicate_keys(Catalogue(spark, run_dir).releases, ["release_id"], name="duplicate_release_ids")


RELEASES_DUPLICATE_IDS_SQL = f"""
SELECT {q.cnt('n > 1')} AS duplicate_release_ids
FROM (SELECT release_id, count(*) AS n FROM releases GROUP BY release_id)
"""


def releases_blank_labels(spark: SparkSession, run_dir: str) -> DataFrame:
    """Releases whose labels field is missing or blank."""
    return P.fused(Catalogue(spark, run_dir).releases, {"empty_labels": P.m_blanks("labels")})


RELEASES_BLANK_LABELS_SQL = f"SELECT {q.cnt(q.blank('labels'))} AS empty_labels FROM releases"


def release_master_join_size(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows of the inner join of releases and masters on master id."""
    cat = Catalogue(spark, run_dir)
    return I.join_cardinality(cat.releases, cat.masters, "master_id",
                              name="n_join_releases_to_masters")


RELEASE_MASTER_JOIN_SIZE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_join_releases_to_masters
FROM releases r JOIN masters m ON r.master_id = m.master_id
"""


def releases_systematic_sample(spark: SparkSession, run_dir: str, modulus: int = 100000,
                               n: int = 10, seed: int | None = None) -> DataFrame:
    """n random releases among those whose id is a multiple of the modulus."""
    return S.systematic_sample(
        Catalogue(spark, run_dir).releases, "release_id", modulus,
        ["release_id", "title", "artists", "labels", "country", "released", "data_quality"], n, seed,
    )


# ---- warehouse tables --------------------------------------------------------------------

def name_map_profile(names: DataFrame, artists: DataFrame) -> DataFrame:
    """An artist name map: rows, blanks, NULL ids, orphan ids and repeated pairs."""
    return I.bridge_profile(names, "artist_id", "norm_name", artists, "artist_id", names=(
        "rows", "null_artist_id", "empty_norm_name", "orphan_mapped_artist_ids", "duplicate_pairs",
    )).select("rows", "empty_norm_name", "null_artist_id", "orphan_mapped_artist_ids", "duplicate_pairs")


def release_bridge_profile(bridge: DataFrame, text: str, releases: DataFrame) -> DataFrame:
    """A release bridge: rows, NULL ids, blanks, orphan releases and repeated pairs."""
    return I.bridge_profile(bridge, "release_id", text, releases, "release_id", names=(
        "rows", "null_release_id", f"empty_{text}", "orphan_release_ids", "duplicate_pairs"))


def name_map_audit(spark: SparkSession, run_dir: str) -> DataFrame:
    """The artist name map: rows, blanks, NULL ids, orphan ids and repeated pairs."""
    cat = Catalogue(spark, run_dir)
    return name_map_profile(W.build_artist_name_map(cat.artists), cat.artists)


def _bridge_audit_sql(bridge_sql: str, id_blank: str) -> str:
    return f"""
SELECT CAST(count(*) AS BIGINT) AS rows, {q.cnt('release_id IS NULL')} AS null_release_id,
       {q.cnt(q.blank(id_blank))} AS empty_{id_blank},
       {q.cnt('NOT EXISTS (SELECT 1 FROM releases r WHERE r.release_id = b.release_id)')} AS orphan_release_ids
FROM ({bridge_sql}) AS b
"""


NAME_MAP_AUDIT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, {q.cnt(q.blank('norm_name'))} AS empty_norm_name,
       {q.cnt('artist_id IS NULL')} AS null_artist_id,
       {q.cnt('NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = m.artist_id)')} AS orphan_mapped_artist_ids,
       (SELECT {q.cnt('n > 1')} FROM (SELECT norm_name, artist_id, count(*) AS n
                                      FROM ({W.ARTIST_NAME_MAP_SQL}) GROUP BY ALL)) AS duplicate_pairs
FROM ({W.ARTIST_NAME_MAP_SQL}) AS m
"""


def release_artists_audit(spark: SparkSession, run_dir: str) -> DataFrame:
    """The release-to-artist bridge: rows, NULL ids, blanks, orphan releases, repeated pairs."""
    cat = Catalogue(spark, run_dir)
    return release_bridge_profile(W.build_release_artists(cat.releases), "artist_norm", cat.releases)


RELEASE_ARTISTS_AUDIT_SQL = f"""
SELECT a.*, (SELECT {q.cnt('n > 1')} FROM (SELECT release_id, artist_norm, count(*) AS n
                                          FROM ({W.RELEASE_ARTISTS_SQL}) GROUP BY ALL)) AS duplicate_pairs
FROM ({_bridge_audit_sql(W.RELEASE_ARTISTS_SQL, 'artist_norm')}) AS a
"""


def release_labels_audit(spark: SparkSession, run_dir: str) -> DataFrame:
    """The label bridge: rows, NULL ids, blank labels and orphan releases."""
    cat = Catalogue(spark, run_dir)
    return release_bridge_profile(W.build_release_labels(cat.releases), "label_norm", cat.releases).drop("duplicate_pairs")


RELEASE_LABELS_AUDIT_SQL = _bridge_audit_sql(W.RELEASE_LABELS_SQL, "label_norm")


def label_counts_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    """The stored label summary: rows, blank labels and NULL counts."""
    return P.fused(Catalogue(spark, run_dir).label_release_counts, {
        "rows": P.m_rows(), "empty_label_norm": P.m_blanks("label_norm"),
        "null_counts": P.m_nulls("n_total_releases"),
    })


LABEL_COUNTS_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, {q.cnt(q.blank('label_norm'))} AS empty_label_norm,
       {q.cnt('n_total_releases IS NULL')} AS null_counts
FROM label_release_counts
"""


def style_genre_profile(styles: DataFrame, genres: DataFrame, releases: DataFrame) -> DataFrame:
    """The style and genre bridges: rows, blank normalised values and orphan releases, in one pass over both."""
    both = styles.select("release_id", F.col("style_norm").alias("item"), F.lit(True).alias("is_style")).unionByName(
        genres.select("release_id", F.col("genre_norm").alias("item"), F.lit(False).alias("is_style")))
    of = lambda which, flag: F.coalesce(F.sum(F.when(which & flag, F.col("n"))), F.lit(0)).cast("bigint")
    style, every = F.col("is_style"), F.lit(True)
    known = I.parent_keys(releases, "release_id").distinct().select(F.col("_key").alias("known"))
    counted = both.groupBy("release_id", "is_style", blank("item").alias("blank")).agg(F.count("*").alias("n"))
    missing = F.col("known").isNull()
    return counted.join(known, F.col("release_id") == F.col("known"), "left").agg(
        of(style, every).alias("style_rows"), of(style, F.col("blank")).alias("empty_style_norm"),
        of(style, missing).alias("orphan_style_release_ids"), of(~style, every).alias("genre_rows"),
        of(~style, F.col("blank")).alias("empty_genre_norm"), of(~style, missing).alias("orphan_genre_release_ids"))


def style_genre_audit(spark: SparkSession, run_dir: str) -> DataFrame:
    """The style and genre bridges: rows, blank normalised values and orphan releases."""
    cat = Catalogue(spark, run_dir)
    return style_genre_profile(W.build_release_styles(cat.releases), W.build_release_genres(cat.releases), cat.releases)


STYLE_GENRE_AUDIT_SQL = f"""
SELECT s.rows AS style_rows, s.empty_style_norm, s.orphan_release_ids AS orphan_style_release_ids,
       g.rows AS genre_rows, g.empty_genre_norm, g.orphan_release_ids AS orphan_genre_release_ids
FROM ({_bridge_audit_sql(W.RELEASE_STYLES_SQL, 'style_norm')}) s,
     ({_bridge_audit_sql(W.RELEASE_GENRES_SQL, 'genre_norm')}) g
"""


def release_labels_dedup_count(spark: SparkSession, run_dir: str) -> DataFrame:
    """Label bridge rows once exact repeats are removed."""
    bridge = W.build_release_labels(Catalogue(spark, run_dir).releases)
    return P.distinct_view(bridge).agg(F.count(F.lit(1)).alias("rows_dedup"))


RELEASE_LABELS_DEDUP_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_dedup FROM (SELECT DISTINCT * FROM ({W.RELEASE_LABELS_SQL}))
"""


def label_counts_reconcile(spark: SparkSession, run_dir: str, cap: int = 1000) -> DataFrame:
    """The stored label summary against counts recomputed from the current releases."""
    cat = Catalogue(spark, run_dir)
    bridge = W.build_release_labels(cat.releases)
    stored = cat.label_release_counts
    card = I.reconcile_cardinality(bridge, "label_norm", stored,
                                   names=("distinct_label_norm_in_xref", "rows_in_counts"))
    bad = I.reconcile_counts(bridge, "label_norm", "release_id", stored, "n_total_releases", cap)
    return card.crossJoin(bad)


LABEL_COUNTS_RECONCILE_SQL = f"""
WITH x AS ({W.RELEASE_LABELS_SQL}),
fresh AS (SELECT label_norm, count(DISTINCT release_id) AS n FROM x GROUP BY label_norm)
SELECT (SELECT CAST(count(DISTINCT label_norm) AS BIGINT) FROM x) AS distinct_label_norm_in_xref,
       (SELECT CAST(count(*) AS BIGINT) FROM label_release_counts) AS rows_in_counts,
       (SELECT CAST(least(count(*), 1000) AS BIGINT) FROM label_release_counts c JOIN fresh f
          ON c.label_norm = f.label_norm
        WHERE c.n_total_releases IS NOT NULL AND c.n_total_releases <> f.n) AS mismatches
"""


TOP_ALIAS_ORPHANS_SQL = """
WITH o AS (
  SELECT * FROM artist_aliases a
  WHERE a.alias_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists r WHERE r.artist_id = a.alias_id)
),
top AS (SELECT alias_id, count(*) AS n FROM o GROUP BY alias_id ORDER BY n DESC, alias_id LIMIT 25)
SELECT t.alias_id, CAST(t.n AS BIGINT) AS n_rows,
       (SELECT CASE WHEN count(*) > 0 THEN list_sort(list(DISTINCT alias_name)) END
        FROM o WHERE o.alias_id = t.alias_id AND alias_name IS NOT NULL) AS alias_names_sample,
       (SELECT coalesce(list_sort(list(DISTINCT artist_id) FILTER (WHERE artist_id IS NOT NULL)), []) ||
               CASE WHEN bool_or(artist_id IS NULL) THEN [NULL::BIGINT] ELSE []::BIGINT[] END
        FROM o WHERE o.alias_id = t.alias_id) AS artist_ids_sample
FROM top t
"""

ARTISTS_BLANK_NAME_ROWS_SQL = f"""
SELECT artist_id, name FROM artists WHERE {q.blank('name')}
ORDER BY artist_id NULLS FIRST, name NULLS FIRST LIMIT 50
"""

LABELS_WITH_PARENT_PREVIEW_SQL = """
SELECT label_id, name, parent_label_id, parent_label_name FROM record_labels WHERE parent_label_id IS NOT NULL
ORDER BY label_id NULLS FIRST, name NULLS FIRST, parent_label_id NULLS FIRST, parent_label_name NULLS FIRST LIMIT 25
"""
