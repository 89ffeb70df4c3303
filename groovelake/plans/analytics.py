"""Catalogue analytics: rankings, rollups, bridges joined to each other, and graph jobs.

Each job takes a SparkSession and a run folder. Hot keys are expected everywhere - one master
holds a tenth of all releases, one label appears on a tenth of them, one artist is credited on
6% - so every grouping relies on partial (map-side) aggregation, distinct counts go through
Spark's two-level distinct plan, and joins against hot keys are left to adaptive execution,
which splits a skewed partition at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.functions.text import (
    WHITESPACE,
    is_whole_number,
    list_items,
    norm,
    trim_ws,
    year_of_released,
)
from groovelake.operators import graph as G
from groovelake.operators import integrity as I
from groovelake.operators.fingerprint import distinct_rows
from groovelake.plans import sql_text as q
from groovelake.plans import warehouse as W
from groovelake.sources.catalog import Catalogue


# ---- graph jobs --------------------------------------------------------------------------

def label_roots(labels: DataFrame) -> DataFrame:
    """Every label resolved to the root of its parent chain, with its depth.

    A label's parent is the smallest non-NULL parent id among its rows. A chain stops at a
    label without parent, a label that is its own parent, or before a parent id that is no
    label (``broken``). Labels on or leading into a cycle get NULL root and depth.
    """
    nodes = (
        labels.where(F.col("label_id").isNotNull())
        .groupBy("label_id")
        .agg(F.min("parent_label_id").alias("parent"))
    )
    return G.resolve_roots(nodes, "label_id", "parent",
                           names=("label_id", "root_label_id", "depth", "broken"))


def label_hierarchy_roots(spark: SparkSession, run_dir: str) -> DataFrame:
    """The root and depth of every label of a run."""
    return label_roots(Catalogue(spark, run_dir).record_labels)


LABEL_HIERARCHY_ROOTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT label_id, min(parent_label_id) AS p FROM record_labels WHERE label_id IS NOT NULL GROUP BY label_id
),
walk AS (
  SELECT label_id, label_id AS cur, 0 AS depth, [label_id] AS seen FROM nodes
  UNION ALL
  SELECT w.label_id, n.p, w.depth + 1, list_append(w.seen, n.p)
  FROM walk w JOIN nodes n ON n.label_id = w.cur
  WHERE n.p IS NOT NULL AND n.p <> n.label_id AND NOT list_contains(w.seen, n.p)
    AND n.p IN (SELECT label_id FROM nodes)
),
last AS (
  SELECT label_id, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(seen, depth) AS seen
  FROM walk GROUP BY label_id
)
SELECT l.label_id,
       CASE WHEN cyc THEN NULL ELSE l.cur END AS root_label_id,
       CASE WHEN cyc THEN NULL ELSE CAST(l.depth AS BIGINT) END AS depth,
       CASE WHEN cyc THEN false ELSE (n.p IS NOT NULL AND n.p NOT IN (SELECT label_id FROM nodes)) END AS broken
FROM last l JOIN nodes n ON n.label_id = l.cur,
     LATERAL (SELECT n.p IS NOT NULL AND n.p <> n.label_id AND list_contains(l.seen, n.p) AS cyc)
"""


def alias_clusters(spark: SparkSession, run_dir: str) -> DataFrame:
    """Artists connected through alias edges, however long the chain, grouped into clusters
    named by their smallest id."""
    aliases = Catalogue(spark, run_dir).artist_aliases
    return G.connected_components(aliases, "artist_id", "alias_id",
                                  names=("artist_id", "cluster_id", "cluster_size"))


ALIAS_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT artist_id AS a, alias_id AS b FROM artist_aliases WHERE artist_id IS NOT NULL AND alias_id IS NOT NULL
  UNION SELECT alias_id, artist_id FROM artist_aliases WHERE artist_id IS NOT NULL AND alias_id IS NOT NULL
),
reach(node, comp) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT e.b, r.comp FROM reach r JOIN e ON e.a = r.node
),
c AS (SELECT node, min(comp) AS comp FROM reach GROUP BY node)
SELECT node AS artist_id, comp AS cluster_id, CAST(count(*) OVER (PARTITION BY comp) AS BIGINT) AS cluster_size
FROM c
"""


# ---- rankings and name matching ----------------------------------------------------------

def top_label_catalogs(spark: SparkSession, run_dir: str, k: int = 100) -> DataFrame:
    """The k labels with the most distinct releases in the run, ranked."""
    counts = W.build_label_release_counts(W.build_release_labels(Catalogue(spark, run_dir).releases))
    top = counts.orderBy(F.col("n_total_releases").desc(), F.col("label_norm").asc()).limit(k)
    # At most k rows reach this window, so ranking them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("n_total_releases").desc(), F.col("label_norm").asc()))
    return top.select(
        rank.cast("bigint").alias("rank"), "label_norm", "label_name_sample",
        F.col("n_total_releases").alias("n_releases"),
    )


TOP_LABEL_CATALOGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_total_releases DESC, label_norm) AS BIGINT) AS rank,
       label_norm, label_name_sample, n_total_releases AS n_releases
FROM ({W.LABEL_RELEASE_COUNTS_SQL})
ORDER BY n_total_releases DESC, label_norm
LIMIT 100
"""


def artist_release_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Distinct releases credited to each artist id, matching normalised names.

    Releases are counted once per name, not once per id of that name. An id with several names gets the sum of
    their counts, less the names that stand on a release after another one of the same id."""
    cat = Catalogue(spark, run_dir)
    credits = W.build_release_artists(cat.releases)
    names = W.build_artist_name_map(cat.artists).withColumnRenamed("norm_name", "artist_norm")
    per_name = credits.groupBy("artist_norm").agg(F.count(F.lit(1)).alias("n"))
    total = names.join(per_name, "artist_norm").groupBy("artist_id").agg(F.sum("n").alias("n"))

    several = names.groupBy("artist_id").agg(F.collect_list("artist_norm").alias("names")).where(F.size("names") > 1)
    first = several.select("artist_id", "names", F.explode("names").alias("first"))
    pairs = first.select("artist_id", "first", F.explode("names").alias("second")).where("first < second")
    beside = credits.join(several.select(F.explode("names").alias("artist_norm")).distinct(), "artist_norm", "left_semi")
    both = beside.withColumnRenamed("artist_norm", "first").join(beside.withColumnRenamed("artist_norm", "second"), "release_id").where("first < second")
    again = both.join(pairs, ["first", "second"]).select("artist_id", "release_id", "second").distinct().groupBy("artist_id").agg(F.count(F.lit(1)).alias("again"))
    return total.join(again, "artist_id", "left").select("artist_id", (F.col("n") - F.coalesce("again", F.lit(0))).alias("n_releases"))


ARTIST_RELEASE_COUNTS_SQL = f"""
SELECT m.artist_id, CAST(count(DISTINCT b.release_id) AS BIGINT) AS n_releases
FROM ({W.RELEASE_ARTISTS_SQL}) b JOIN ({W.ARTIST_NAME_MAP_SQL}) m ON b.artist_norm = m.norm_name
GROUP BY m.artist_id
"""


def artist_name_collisions(spark: SparkSession, run_dir: str) -> DataFrame:
    """Normalised artist names that map to two or more artist ids."""
    names = W.build_artist_name_map(Catalogue(spark, run_dir).artists)
    return (
        names.groupBy("norm_name")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("artist_id")).alias("artist_ids"))
        .where(F.col("n_ids") >= 2)
    )


ARTIST_NAME_COLLISIONS_SQL = f"""
SELECT norm_name, CAST(count(*) AS BIGINT) AS n_ids, list_sort(list(artist_id)) AS artist_ids
FROM ({W.ARTIST_NAME_MAP_SQL}) GROUP BY norm_name HAVING count(*) >= 2
"""


# ---- release rollups ---------------------------------------------------------------------

def releases_country_decade_rollup(spark: SparkSession, run_dir: str) -> DataFrame:
    """Distinct releases by country and decade, with country subtotals and a grand total."""
    releases = Catalogue(spark, run_dir).releases
    decade = (F.floor(year_of_released("released") / 10) * 10).cast("bigint")
    base = releases.select("country", decade.alias("decade"), "release_id")
    level = F.when(F.grouping_id() == 0, "country_decade").otherwise("country")
    grouped = base.groupingSets([["country", "decade"], ["country"]], "country", "decade").agg(
        level.alias("level"), F.count_distinct("release_id").alias("n_releases")
    )
    # A global aggregate always yields its row, so the grand total exists even for no releases.
    total = base.agg(F.count_distinct("release_id").alias("n_releases")).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("bigint").alias("decade"), "n_releases",
    )
    return grouped.select("level", "country", "decade", "n_releases").unionByName(total)


RELEASES_COUNTRY_DECADE_ROLLUP_SQL = f"""
SELECT CASE grouping(country, decade) WHEN 0 THEN 'country_decade' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, decade, CAST(count(DISTINCT release_id) AS BIGINT) AS n_releases
FROM (SELECT country, CAST(floor(({q.year('released')}) / 10) * 10 AS BIGINT) AS decade, release_id FROM releases)
GROUP BY ROLLUP (country, decade)
"""


def genre_style_pairs(spark: SparkSession, run_dir: str) -> DataFrame:
    """Distinct releases carrying each (genre, style) combination."""
    releases = Catalogue(spark, run_dir).releases
    genres = W.build_release_genres(releases).select("release_id", "genre_norm")
    styles = W.build_release_styles(releases).select("release_id", "style_norm")
    return (
        genres.join(styles, "release_id")
        .groupBy("genre_norm", "style_norm")
        .agg(F.count_distinct("release_id").alias("n_releases"))
    )


GENRE_STYLE_PAIRS_SQL = f"""
SELECT g.genre_norm, s.style_norm, CAST(count(DISTINCT g.release_id) AS BIGINT) AS n_releases
FROM ({W.RELEASE_GENRES_SQL}) g JOIN ({W.RELEASE_STYLES_SQL}) s ON g.release_id = s.release_id
GROUP BY ALL
"""


def _distinct_releases(releases: DataFrame, keep) -> DataFrame:
    """Distinct full releases rows with a release id, projected onto the columns a job needs;
    only those columns and a row fingerprint are shuffled, not the whole row."""
    return distinct_rows(releases.where(F.col("release_id").isNotNull()), keep)


def format_unit_totals(spark: SparkSession, run_dir: str) -> DataFrame:
    """Physical units per format: formats and quantities paired by position.

    Only positions present in both lists pair up; a quantity that is not a whole number adds
    nothing to the units but its format still counts the release.
    """
    rows = _distinct_releases(Catalogue(spark, run_dir).releases, ["release_id", "formats", "format_qtys"]).select(
        "release_id", F.split("formats", ", ").alias("_f"), F.split("format_qtys", ", ").alias("_q")
    )
    paired = rows.select(
        "release_id", F.posexplode("_f").alias("_pos", "_item"), "_q"
    ).where(F.col("_pos") < F.size("_q"))
    qty = F.element_at("_q", F.col("_pos") + 1)
    units = F.when(qty.rlike(r"\A[0-9]+\z"), qty.try_cast("decimal(28,0)"))
    return paired.select("release_id", trim_ws("_item").alias("format"), units.alias("_units")).groupBy(
        "format"
    ).agg(
        F.count_distinct("release_id").alias("n_releases"),
        F.coalesce(F.sum("_units"), F.lit(0)).try_cast("bigint").alias("units"),
    )


FORMAT_UNIT_TOTALS_SQL = rf"""
WITH r AS (SELECT DISTINCT * FROM releases WHERE release_id IS NOT NULL),
p AS (
  SELECT release_id, string_split(formats, ', ') AS f, string_split(format_qtys, ', ') AS qq FROM r
),
x AS (
  SELECT release_id, unnest(list_slice(f, 1, least(len(f), len(qq)))) AS item,
         unnest(list_slice(qq, 1, least(len(f), len(qq)))) AS qty
  FROM p WHERE f IS NOT NULL AND qq IS NOT NULL
)
SELECT regexp_replace(item, '^{q.WS}+|{q.WS}+$', '', 'g') AS format,
       CAST(count(DISTINCT release_id) AS BIGINT) AS n_releases,
       TRY_CAST(coalesce(sum(CASE WHEN regexp_full_match(qty, '[0-9]+') THEN TRY_CAST(qty AS DECIMAL(28, 0)) END), 0) AS BIGINT) AS units
FROM x GROUP BY 1
"""


def master_release_stats(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per master id found in releases: releases, earliest year, countries, and whether the
    master exists."""
    cat = Catalogue(spark, run_dir)
    stats = (
        cat.releases.where(F.col("master_id").isNotNull())
        .groupBy("master_id")
        .agg(
            F.count_distinct("release_id").alias("n_releases"),
            F.min(year_of_released("released")).alias("first_year"),
            F.count_distinct("country").alias("n_countries"),
        )
    )
    known = cat.masters.select("master_id").where(F.col("master_id").isNotNull()).distinct()
    return stats.join(known.withColumn("in_masters", F.lit(True)), "master_id", "left").select(
        "master_id", "n_releases", "first_year", "n_countries",
        F.coalesce("in_masters", F.lit(False)).alias("in_masters"),
    )


MASTER_RELEASE_STATS_SQL = f"""
SELECT master_id, CAST(count(DISTINCT release_id) AS BIGINT) AS n_releases,
       min({q.year('released')}) AS first_year, CAST(count(DISTINCT country) AS BIGINT) AS n_countries,
       master_id IN (SELECT master_id FROM masters WHERE master_id IS NOT NULL) AS in_masters
FROM releases WHERE master_id IS NOT NULL GROUP BY master_id
"""


def release_credit_roles(spark: SparkSession, run_dir: str) -> DataFrame:
    """Credits and releases per role, from 'Role: Name' items of the flattened credits."""
    rows = _distinct_releases(Catalogue(spark, run_dir).releases, ["release_id", "credits_flat"]).select(
        "release_id", F.explode(F.split("credits_flat", "; ")).alias("_item")
    )
    cut = F.instr("_item", ": ")
    return (
        rows.where(cut > 0)
        .select("release_id", trim_ws(F.substring("_item", F.lit(1), cut - 1)).alias("role"))
        .groupBy("role")
        .agg(F.count(F.lit(1)).alias("n_credits"), F.count_distinct("release_id").alias("n_releases"))
    )


RELEASE_CREDIT_ROLES_SQL = rf"""
WITH x AS (
  SELECT release_id, unnest(string_split(credits_flat, '; ')) AS item
  FROM (SELECT DISTINCT * FROM releases WHERE release_id IS NOT NULL)
)
SELECT regexp_replace(substr(item, 1, strpos(item, ': ') - 1), '^{q.WS}+|{q.WS}+$', '', 'g') AS role,
       CAST(count(*) AS BIGINT) AS n_credits, CAST(count(DISTINCT release_id) AS BIGINT) AS n_releases
FROM x WHERE strpos(item, ': ') > 0 GROUP BY 1
"""


def shared_barcodes(spark: SparkSession, run_dir: str) -> DataFrame:
    """Barcodes found on two or more distinct releases, with those release ids."""
    releases = Catalogue(spark, run_dir).releases
    items = releases.where(F.col("release_id").isNotNull()).select(
        "release_id", F.explode(F.split("identifiers_flat", "; ")).alias("_item")
    )
    code = F.regexp_replace(F.substring("_item", 10, 1 << 30), WHITESPACE + "+", "")
    codes = items.where(F.col("_item").startswith("Barcode: ")).select("release_id", code.alias("barcode"))
    return (
        codes.where(F.length("barcode") > 0)
        .groupBy("barcode")
        .agg(F.array_sort(F.collect_set("release_id")).alias("release_ids"))
        .select("barcode", F.size("release_ids").cast("bigint").alias("n_releases"), "release_ids")
        .where(F.col("n_releases") >= 2)
    )


SHARED_BARCODES_SQL = rf"""
WITH x AS (
  SELECT release_id, unnest(string_split(identifiers_flat, '; ')) AS item FROM releases WHERE release_id IS NOT NULL
),
b AS (
  SELECT DISTINCT release_id, regexp_replace(substr(item, 10), '{q.WS}+', '', 'g') AS barcode
  FROM x WHERE starts_with(item, 'Barcode: ')
)
SELECT barcode, CAST(count(*) AS BIGINT) AS n_releases, list_sort(list(release_id)) AS release_ids
FROM b WHERE length(barcode) > 0 GROUP BY barcode HAVING count(*) >= 2
"""


def duplicate_release_candidates(spark: SparkSession, run_dir: str) -> DataFrame:
    """Groups of release ids with equal normalised title, artists and labels."""
    releases = Catalogue(spark, run_dir).releases
    keyed = releases.where(F.col("release_id").isNotNull()).select(
        norm("title").alias("title_norm"), norm("artists").alias("artists_norm"),
        norm("labels").alias("labels_norm"), "release_id",
    ).where((F.length("title_norm") > 0) & (F.length("artists_norm") > 0) & (F.length("labels_norm") > 0))
    return (
        keyed.groupBy("title_norm", "artists_norm", "labels_norm")
        .agg(F.array_sort(F.collect_set("release_id")).alias("release_ids"))
        .select("title_norm", "artists_norm", "labels_norm",
                F.size("release_ids").cast("bigint").alias("n_releases"), "release_ids")
        .where(F.col("n_releases") >= 2)
    )


DUPLICATE_RELEASE_CANDIDATES_SQL = f"""
WITH k AS (
  SELECT DISTINCT {q.norm('title')} AS title_norm, {q.norm('artists')} AS artists_norm,
         {q.norm('labels')} AS labels_norm, release_id
  FROM releases WHERE release_id IS NOT NULL
)
SELECT title_norm, artists_norm, labels_norm, CAST(count(*) AS BIGINT) AS n_releases,
       list_sort(list(release_id)) AS release_ids
FROM k WHERE length(title_norm) > 0 AND length(artists_norm) > 0 AND length(labels_norm) > 0
GROUP BY ALL HAVING count(*) >= 2
"""


# ---- collection --------------------------------------------------------------------------

def collection_genre_ratings(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per normalised genre of a user's collection: items, rated items and mean rating.

    Repeated entries are copies of one instance, so (instance, genre, rating) triples are
    made distinct once and then counted; ratings 1 to 5 count as rated.
    """
    entries = Catalogue(spark, run_dir).collection_entries
    triples = entries.select(
        "instance_id", "rating", F.explode(list_items("genres")).alias("_item")
    ).select(norm("_item").alias("genre_norm"), "instance_id", "rating").distinct()
    rated = F.col("rating").between(1, 5)
    return triples.groupBy("genre_norm").agg(
        F.count_distinct("instance_id").alias("n_items"),
        F.count_if(rated).alias("n_rated"),
        F.avg(F.when(rated, F.col("rating"))).alias("avg_rating"),
    )


COLLECTION_GENRE_RATINGS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM collection_entries),
t AS (
  SELECT DISTINCT {q.norm('item')} AS genre_norm, instance_id, rating
  FROM (SELECT instance_id, rating, unnest({q.items('genres')}) AS item FROM e)
)
SELECT genre_norm, CAST(count(DISTINCT instance_id) AS BIGINT) AS n_items,
       {q.cnt('rating BETWEEN 1 AND 5')} AS n_rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM t GROUP BY genre_norm
"""


def collection_monthly_additions(spark: SparkSession, run_dir: str) -> DataFrame:
    """Collection additions per 'yyyy-mm' month of the text timestamp, as written."""
    entries = Catalogue(spark, run_dir).collection_entries
    head = F.substring("date_added", 1, 7)
    month = F.when(head.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), head)
    return entries.groupBy(month.alias("month")).agg(F.count_distinct("instance_id").alias("n_added"))


COLLECTION_MONTHLY_ADDITIONS_SQL = """
SELECT CASE WHEN regexp_full_match(substr(date_added, 1, 7), '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN substr(date_added, 1, 7) END AS month,
       CAST(count(DISTINCT instance_id) AS BIGINT) AS n_added
FROM collection_entries GROUP BY 1
"""


def collection_orphans(spark: SparkSession, run_dir: str) -> DataFrame:
    """Collection entries whose release is NULL or missing from the catalogue."""
    cat = Catalogue(spark, run_dir)
    entries = cat.collection_entries.select("instance_id", "release_id", "title")
    return I.orphan_rows(entries, "release_id", cat.releases, "release_id", include_null=True).distinct()


COLLECTION_ORPHANS_SQL = """
SELECT DISTINCT instance_id, release_id, title FROM collection_entries c
WHERE c.release_id IS NULL OR NOT EXISTS (SELECT 1 FROM releases r WHERE r.release_id = c.release_id)
"""


# ---- labels and aliases ------------------------------------------------------------------

def label_sublabel_consistency(spark: SparkSession, run_dir: str) -> DataFrame:
    """(label, child) pairs listed in a sublabel list or pointed at by a parent id, not both."""
    labels = Catalogue(spark, run_dir).record_labels
    listed = (
        labels.where(F.col("label_id").isNotNull())
        .select("label_id", F.explode(F.split("sublabel_ids_csv", ", ")).alias("_item"))
        .where(is_whole_number("_item"))
        .select("label_id", F.col("_item").cast("bigint").alias("child_id"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    pointed = (
        labels.where(F.col("label_id").isNotNull() & F.col("parent_label_id").isNotNull())
        .select(F.col("parent_label_id").alias("label_id"), F.col("label_id").alias("child_id"))
        .distinct()
        .withColumn("pointed", F.lit(True))
    )
    both = listed.join(pointed, ["label_id", "child_id"], "full_outer")
    return both.select(
        "label_id", "child_id",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("pointed", F.lit(False)).alias("pointed"),
    ).where(F.col("listed") != F.col("pointed"))


LABEL_SUBLABEL_CONSISTENCY_SQL = """
WITH listed AS (
  SELECT DISTINCT label_id, TRY_CAST(item AS BIGINT) AS child_id
  FROM (SELECT label_id, unnest(string_split(sublabel_ids_csv, ', ')) AS item FROM record_labels
        WHERE label_id IS NOT NULL)
  WHERE regexp_full_match(item, '[+-]?[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL
),
pointed AS (
  SELECT DISTINCT parent_label_id AS label_id, label_id AS child_id FROM record_labels
  WHERE label_id IS NOT NULL AND parent_label_id IS NOT NULL
)
SELECT coalesce(l.label_id, p.label_id) AS label_id, coalesce(l.child_id, p.child_id) AS child_id,
       l.label_id IS NOT NULL AS listed, p.label_id IS NOT NULL AS pointed
FROM listed l FULL OUTER JOIN pointed p ON l.label_id = p.label_id AND l.child_id = p.child_id
WHERE l.label_id IS NULL OR p.label_id IS NULL
"""


def alias_asymmetry(spark: SparkSession, run_dir: str) -> DataFrame:
    """Alias edges (between different ids) whose reverse edge is missing."""
    aliases = Catalogue(spark, run_dir).artist_aliases
    pairs = (
        aliases.where(F.col("artist_id").isNotNull() & F.col("alias_id").isNotNull()
                      & (F.col("artist_id") != F.col("alias_id")))
        .select("artist_id", "alias_id")
        .distinct()
    )
    reverse = pairs.select(F.col("alias_id").alias("artist_id"), F.col("artist_id").alias("alias_id"))
    return pairs.join(reverse, ["artist_id", "alias_id"], "left_anti")


ALIAS_ASYMMETRY_SQL = """
WITH p AS (SELECT DISTINCT artist_id, alias_id FROM artist_aliases
           WHERE artist_id IS NOT NULL AND alias_id IS NOT NULL AND artist_id <> alias_id)
SELECT artist_id, alias_id FROM p
WHERE NOT EXISTS (SELECT 1 FROM p r WHERE r.artist_id = p.alias_id AND r.alias_id = p.artist_id)
"""


# ---- month-over-month label catalogues and main-release consistency ---------------------

def label_catalog_growth(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per normalised label: distinct releases in the previous and current runs, and how many
    release ids joined or left its catalogue between them.

    Both runs are reduced to distinct (label, release) pairs, joined on the pair with a full
    outer join (one shuffle on the pair, no hot key since every pair is distinct) and counted
    per label with partial aggregation.
    """
    cat = Catalogue(spark, run_dir)

    def pairs(releases: DataFrame, flag: str) -> DataFrame:
        bridge = W.build_release_labels(releases)
        return bridge.select("label_norm", "release_id").distinct().withColumn(flag, F.lit(True))

    both = pairs(cat.releases_prev, "_old").join(pairs(cat.releases, "_new"), ["label_norm", "release_id"], "full_outer")
    old, new = F.coalesce("_old", F.lit(False)), F.coalesce("_new", F.lit(False))
    return both.groupBy("label_norm").agg(
        F.count_if(old).alias("n_prev"), F.count_if(new).alias("n_curr"),
        F.count_if(new & ~old).alias("n_joined"), F.count_if(old & ~new).alias("n_left"),
    )


LABEL_CATALOG_GROWTH_SQL = f"""
WITH o AS (SELECT DISTINCT label_norm, release_id FROM ({W.RELEASE_LABELS_SQL.replace('FROM releases', 'FROM releases_prev')})),
n AS (SELECT DISTINCT label_norm, release_id FROM ({W.RELEASE_LABELS_SQL}))
SELECT label_norm,
       CAST(count(*) FILTER (WHERE in_old) AS BIGINT) AS n_prev, CAST(count(*) FILTER (WHERE in_new) AS BIGINT) AS n_curr,
       CAST(count(*) FILTER (WHERE in_new AND NOT in_old) AS BIGINT) AS n_joined,
       CAST(count(*) FILTER (WHERE in_old AND NOT in_new) AS BIGINT) AS n_left
FROM (
  SELECT coalesce(o.label_norm, n.label_norm) AS label_norm, o.label_norm IS NOT NULL AS in_old,
         n.label_norm IS NOT NULL AS in_new
  FROM o FULL OUTER JOIN n ON o.label_norm = n.label_norm AND o.release_id = n.release_id
) GROUP BY label_norm
"""


def main_release_master_mismatch(spark: SparkSession, run_dir: str) -> DataFrame:
    """Masters whose main release belongs to another master: distinct (master, main release,
    the release's own master id) triples where the release carries a different master id."""
    cat = Catalogue(spark, run_dir)
    masters = cat.masters.where(F.col("master_id").isNotNull() & F.col("main_release_id").isNotNull()).select(
        "master_id", "main_release_id").distinct()
    owners = cat.releases.where(F.col("release_id").isNotNull() & F.col("master_id").isNotNull()).select(
        F.col("release_id").alias("main_release_id"), F.col("master_id").alias("release_master_id")).distinct()
    return masters.join(owners, "main_release_id").where(F.col("release_master_id") != F.col("master_id")).select(
        "master_id", "main_release_id", "release_master_id")


MAIN_RELEASE_MASTER_MISMATCH_SQL = """
SELECT DISTINCT m.master_id, m.main_release_id, r.master_id AS release_master_id
FROM masters m JOIN releases r ON r.release_id = m.main_release_id
WHERE m.master_id IS NOT NULL AND r.master_id IS NOT NULL AND r.master_id <> m.master_id
"""


def alias_name_drift(spark: SparkSession, run_dir: str) -> DataFrame:
    """Alias spellings that no longer match the artist they point at.

    An alias row repeats the name of the artist its alias id names, so a spelling that matches
    none of that artist's normalised names is stale or mistyped. The spellings are counted per
    (alias id, normalised spelling) with partial aggregation; Catalyst applies the anti join
    against the artists' (id, normalised name) pairs before that aggregation, which keys the
    join on the spelling too, so one hot alias id with many spellings does not land in one
    task. Blank spellings and artists without a usable name are left to the blank-name audits.
    ``artist_norm`` is the smallest of the artist's normalised names.
    """
    cat = Catalogue(spark, run_dir)
    spellings = (
        cat.artist_aliases.where(F.col("alias_id").isNotNull())
        .select("alias_id", norm("alias_name").alias("alias_norm"), "artist_id")
        .where(F.length("alias_norm") > 0)
        .groupBy("alias_id", "alias_norm")
        .agg(F.count(F.lit(1)).alias("n_alias_rows"), F.count_distinct("artist_id").alias("n_owners"))
    )
    names = (
        cat.artists.where(F.col("artist_id").isNotNull())
        .select(F.col("artist_id").alias("alias_id"), norm("name").alias("artist_norm"))
        .where(F.length("artist_norm") > 0)
        .distinct()
    )
    stale = spellings.join(names.withColumnRenamed("artist_norm", "alias_norm"), ["alias_id", "alias_norm"], "left_anti")
    current = names.groupBy("alias_id").agg(F.min("artist_norm").alias("artist_norm"))
    return stale.join(current, "alias_id").select("alias_id", "alias_norm", "artist_norm", "n_alias_rows", "n_owners")


ALIAS_NAME_DRIFT_SQL = f"""
WITH p AS (
  SELECT alias_id, alias_norm, CAST(count(*) AS BIGINT) AS n_alias_rows,
         CAST(count(DISTINCT artist_id) AS BIGINT) AS n_owners
  FROM (SELECT alias_id, {q.norm('alias_name')} AS alias_norm, artist_id
        FROM artist_aliases WHERE alias_id IS NOT NULL)
  WHERE length(alias_norm) > 0 GROUP BY alias_id, alias_norm
),
a AS (
  SELECT DISTINCT artist_id, artist_norm
  FROM (SELECT artist_id, {q.norm('name')} AS artist_norm FROM artists WHERE artist_id IS NOT NULL)
  WHERE length(artist_norm) > 0
)
SELECT p.alias_id, p.alias_norm, c.artist_norm, p.n_alias_rows, p.n_owners
FROM p JOIN (SELECT artist_id, min(artist_norm) AS artist_norm FROM a GROUP BY artist_id) c ON c.artist_id = p.alias_id
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.artist_id = p.alias_id AND a.artist_norm = p.alias_norm)
"""


def master_year_consistency(spark: SparkSession, run_dir: str) -> DataFrame:
    """Masters dated later than the earliest readable release year among their releases.

    A master's year should be the year of its first release; a later year usually means it was
    entered from a reissue. Releases are reduced to one row per master (earliest year and
    distinct release count) with partial aggregation before they meet the masters, so a master
    holding a tenth of all releases costs one small aggregate. One row per distinct (master,
    year) pair of the masters table, so a repeated master id with two years shows both.
    """
    cat = Catalogue(spark, run_dir)
    firsts = (
        cat.releases.where(F.col("master_id").isNotNull())
        .groupBy("master_id")
        .agg(F.min(year_of_released("released")).alias("first_release_year"),
             F.count_distinct("release_id").alias("n_releases"))
    )
    masters = cat.masters.where(F.col("master_id").isNotNull() & F.col("year").isNotNull()).select(
        "master_id", F.col("year").alias("master_year")).distinct()
    return masters.join(firsts, "master_id").where(F.col("master_year") > F.col("first_release_year")).select(
        "master_id", "master_year", "first_release_year", "n_releases")


MASTER_YEAR_CONSISTENCY_SQL = f"""
WITH r AS (
  SELECT master_id, min({q.year('released')}) AS first_release_year,
         CAST(count(DISTINCT release_id) AS BIGINT) AS n_releases
  FROM releases WHERE master_id IS NOT NULL GROUP BY master_id
)
SELECT DISTINCT m.master_id, m.year AS master_year, r.first_release_year, r.n_releases
FROM masters m JOIN r ON r.master_id = m.master_id
WHERE m.year > r.first_release_year
"""


def catalog_number_conflicts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Catalogue numbers that one label gave to releases of two or more different masters.

    A release lists its labels and their catalogue numbers as two ', '-separated lists that
    pair by position; releases whose lists differ in length cannot be paired and are left out.
    Label names and catalogue numbers are compared normalised (``norm``), blank ones skipped.
    One row per (label, catalogue number) carried by two or more distinct release ids that
    belong to two or more distinct masters: the same number on different works is usually a
    typing error. Both distinct counts go through Spark's expand-based distinct aggregation,
    keyed on the pair and the id, so the label on a tenth of all releases spreads over its many
    catalogue numbers.
    """
    releases = Catalogue(spark, run_dir).releases
    lists = releases.where(
        F.col("release_id").isNotNull() & F.col("labels").isNotNull() & F.col("label_catnos").isNotNull()
    ).select("release_id", "master_id", F.split("labels", ", ").alias("_l"), F.split("label_catnos", ", ").alias("_c"))
    pairs = (
        lists.where(F.size("_l") == F.size("_c"))
        .select("release_id", "master_id", "_c", F.posexplode("_l").alias("_pos", "_label"))
        .select("release_id", "master_id", norm("_label").alias("label_norm"),
                norm(F.element_at("_c", F.col("_pos") + 1)).alias("catno_norm"))
        .where((F.length("label_norm") > 0) & (F.length("catno_norm") > 0))
    )
    return (
        pairs.groupBy("label_norm", "catno_norm")
        .agg(F.count_distinct("release_id").alias("n_releases"), F.count_distinct("master_id").alias("n_masters"))
        .where((F.col("n_releases") >= 2) & (F.col("n_masters") >= 2))
    )


CATALOG_NUMBER_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT release_id, master_id, string_split(labels, ', ') AS l, string_split(label_catnos, ', ') AS c
  FROM releases
  WHERE release_id IS NOT NULL AND labels IS NOT NULL AND label_catnos IS NOT NULL
    AND len(string_split(labels, ', ')) = len(string_split(label_catnos, ', '))
),
p AS (SELECT release_id, master_id, unnest(l) AS li, unnest(c) AS ci FROM r),
n AS (SELECT release_id, master_id, {q.norm('li')} AS label_norm, {q.norm('ci')} AS catno_norm FROM p)
SELECT label_norm, catno_norm, CAST(count(DISTINCT release_id) AS BIGINT) AS n_releases,
       CAST(count(DISTINCT master_id) AS BIGINT) AS n_masters
FROM n WHERE length(label_norm) > 0 AND length(catno_norm) > 0
GROUP BY label_norm, catno_norm
HAVING count(DISTINCT release_id) >= 2 AND count(DISTINCT master_id) >= 2
"""
