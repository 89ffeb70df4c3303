"""Relations between artists, labels and releases: distances, near names and looping parents, and what the feed's links by id add to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.functions.text import trim_ws
from groovelake.operators.graph import distances_through, find_loops, most_partners
from groovelake.plans import warehouse as W
from groovelake.plans.analytics import label_roots
from groovelake.plans.xml_jobs import release_xml_edges
from groovelake.sources.catalog import Catalogue

SHORTEST_NAME = 5


def artist_separation(spark: SparkSession, run_dir: str, start: str | None = None) -> DataFrame:
    """Fewest shared releases between a chosen artist and every artist that can be reached from it.

    ``start`` is a normalised name; by default the artist with the most partners."""
    links = W.build_release_artists(Catalogue(spark, run_dir).releases)
    start = start or most_partners(links, "artist_norm", "release_id")
    if start is None:
        return spark.createDataFrame([], "artist_norm string, distance bigint")
    return distances_through(links, "artist_norm", "release_id", start, names=("artist_norm", "distance"))


def label_parent_cycles(spark: SparkSession, run_dir: str) -> DataFrame:
    """Staged labels whose parent chain enters a loop, with the smallest label id on it, so that an editor can break it."""
    labels = Catalogue(spark, run_dir).record_labels_next
    parents = labels.where("label_id is not null").groupBy("label_id").agg(F.min("parent_label_id").alias("parent"))
    return find_loops(parents, "label_id", "parent", names=("label_id", "loop_label_id", "on_loop"))


def near_names(names: DataFrame, shortest: int = SHORTEST_NAME) -> DataFrame:
    """Pairs of different names (name, n_ids) that one inserted, deleted or replaced character turns into each other.

    Two such names are equal once a character is left out of one or both. So each name meets others by hashes of
    itself and of its forms without one character, however common its beginning is; candidates are then compared in full."""
    long_enough = names.where(F.length("name") >= shortest)
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.xxhash64(
        F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name")))))
    forms = long_enough.select("name", "n_ids", F.explode(F.array_distinct(F.concat(without, F.array(F.xxhash64("name"))))).alias("form"))
    one, two = (forms.select("form", F.col("name").alias(f"name_{side}"), F.col("n_ids").alias(f"n_ids_{side}")) for side in "ab")
    return one.join(two, "form").where((F.col("name_a") < F.col("name_b")) & (F.levenshtein("name_a", "name_b") == 1)).select(
        "name_a", "name_b", "n_ids_a", "n_ids_b").distinct()


def artist_name_near_matches(spark: SparkSession, run_dir: str) -> DataFrame:
    """Artist names one character apart, likely misspelt duplicates, with the number of artist ids of each."""
    ids = W.build_artist_name_map(Catalogue(spark, run_dir).artists)
    return near_names(ids.groupBy(F.col("norm_name").alias("name")).agg(F.count(F.lit(1)).alias("n_ids")))


def _feed_links(spark: SparkSession, run_dir: str, kind: str) -> DataFrame:
    """Distinct (release_id, entity_id) links of the feed to artists or labels with an id."""
    return release_xml_edges(spark, run_dir).where((F.col("kind") == kind) & F.col("entity_id").isNotNull()).select("release_id", "entity_id").distinct()


def label_family_catalogs(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per label family (a root label with all labels below it) its labels, the feed's releases on any of them and those on the root itself."""
    labels = label_roots(Catalogue(spark, run_dir).record_labels).where("root_label_id is not null")
    per_release = labels.join(_feed_links(spark, run_dir, "label"), F.col("label_id") == F.col("entity_id")).groupBy("root_label_id", "release_id").agg(
        F.max(F.col("label_id") == F.col("root_label_id")).alias("on_root"))
    issued = per_release.groupBy("root_label_id").agg(F.count(F.lit(1)).alias("n_releases"), F.count_if("on_root").alias("n_root_releases"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return labels.groupBy("root_label_id").agg(F.count(F.lit(1)).alias("n_labels")).join(issued, "root_label_id", "left").select(
        "root_label_id", "n_labels", zero("n_releases"), zero("n_root_releases"))


def label_move_impact(spark: SparkSession, run_dir: str) -> DataFrame:
    """Labels that are new, gone or under another root in the staged labels, with the feed's releases that each takes along."""
    cat = Catalogue(spark, run_dir)
    old, new = (label_roots(df).select("label_id", F.col("root_label_id").alias(f"{age}_root_label_id"), F.lit(True).alias(age))
                for df, age in ((cat.record_labels, "old"), (cat.record_labels_next, "new")))
    moved = old.join(new, "label_id", "full").where("old is null or new is null or not (old_root_label_id <=> new_root_label_id)")
    issued = _feed_links(spark, run_dir, "label").groupBy(F.col("entity_id").alias("label_id")).agg(F.count(F.lit(1)).alias("n"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("moved")
    return moved.join(issued, "label_id", "left").select(
        "label_id", change.alias("change"), "old_root_label_id", "new_root_label_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_releases"))


def artist_discography(spark: SparkSession, run_dir: str) -> DataFrame:
    """The feed's releases of each artist id: under the own name, under direct aliases, with groups of either, and all together."""
    cat = Catalogue(spark, run_dir)
    credits = _feed_links(spark, run_dir, "artist")
    edges = cat.artist_aliases.where("artist_id != alias_id").select("artist_id", "alias_id")
    aliases = edges.unionByName(edges.select(F.col("alias_id").alias("artist_id"), F.col("artist_id").alias("alias_id"))).distinct()
    members = cat.artist_memberships.where("group_id is not null and member_id is not null").select(F.col("member_id").alias("artist_id"), "group_id").distinct()
    groups = members.unionByName(members.select(F.col("artist_id").alias("alias_id"), "group_id").join(aliases, "alias_id").select("artist_id", "group_id")).distinct()

    def credited(links: DataFrame, through: str, kind: str) -> DataFrame:
        return links.join(credits, F.col(through) == F.col("entity_id")).select("artist_id", "release_id", F.lit(kind).alias("kind"))

    every = credits.select(F.col("entity_id").alias("artist_id"), "release_id", F.lit("own").alias("kind")).unionByName(
        credited(aliases, "alias_id", "alias")).unionByName(credited(groups, "group_id", "group"))
    kinds = ("own", "alias", "group")
    per_release = every.groupBy("artist_id", "release_id").agg(*[F.max(F.col("kind") == k).alias(k) for k in kinds])
    return per_release.groupBy("artist_id").agg(*[F.count_if(k).alias(f"n_{k}") for k in kinds], F.count(F.lit(1)).alias("n_releases"))


def release_artist_resolution(spark: SparkSession, run_dir: str) -> DataFrame:
    """One artist id for each name credited on a release: the only one of that name, or the only one that also made the release's master.

    Ids are counted per name, and makers meet a release through its master, so a common name never brings all its ids to each of its releases."""
    cat = Catalogue(spark, run_dir)
    ids = F.transform(F.split("master_artist_ids", ","), lambda x: trim_ws(x))
    makers = cat.masters.where("master_id is not null").select(
        "master_id", F.explode(F.transform(F.filter(ids, lambda x: x.rlike(r"\A[0-9]+\z")), lambda x: x.try_cast("bigint"))).alias("artist_id")).distinct()
    names = W.build_artist_name_map(cat.artists).withColumnRenamed("norm_name", "artist_norm")
    made = cat.releases.where("release_id is not null and master_id is not null").select("release_id", "master_id").join(
        makers.join(names, "artist_id"), "master_id").groupBy("release_id", "artist_norm").agg(F.min("artist_id").alias("maker"), F.max("artist_id").alias("last_maker"))
    candidates = names.groupBy("artist_norm").agg(F.count(F.lit(1)).alias("n"), F.min("artist_id").alias("one"))
    found = W.build_release_artists(cat.releases).join(made, ["release_id", "artist_norm"], "left").join(candidates, "artist_norm", "left")
    n, by_master = F.coalesce("n", F.lit(0)).cast("bigint"), F.col("maker") == F.col("last_maker")
    return found.select("release_id", "artist_norm", n.alias("n_candidates"), F.when(n == 1, F.col("one")).when(by_master, F.col("maker")).alias("artist_id"),
                        F.when(n == 0, "unknown").when(n == 1, "name").when(by_master, "master").otherwise("ambiguous").alias("method"))
