"""Parsing raw ``<release>`` XML records into typed release rows.

Records arrive as text in a column (one element per row). Spark's built-in ``from_xml`` parses
them on the executors under a declared layout, in PERMISSIVE mode: a record that is not
well-formed (truncated, or with an undefined entity) comes back with its text in a corrupt
record column instead of failing the job. A record is good when it parsed, its root element is
``<release>`` and its ``id`` attribute is an integer; everything else is quarantined.

Keeping the newest version per release is an aggregation, not a window: ``max`` over a struct
led by (received_at, record_no) merges partial maxima on every task before the shuffle, so a
release re-sent thousands of times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Layout of one <release> element as the feed delivers it.
RELEASE_LAYOUT = (
    "struct<_id string, _status string, title string,"
    " artists struct<artist array<struct<id string, name string>>>,"
    " labels struct<label array<struct<_name string, _catno string, _id string>>>,"
    " formats struct<format array<struct<_name string, _qty string,"
    " descriptions struct<description array<string>>>>>,"
    " genres struct<genre array<string>>, styles struct<style array<string>>,"
    " country string, released string, master_id struct<_VALUE string, _is_main_release string>,"
    " data_quality string, notes string, _corrupt_record string>"
)

PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Text is kept exactly as written: no trimming of values.
    "ignoreSurroundingSpaces": "false",
}

# A byte-order mark, an XML declaration, comments and a document type before the root element.
PROLOGUE = r"(?s)\A\x{FEFF}?(?:\s+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[[^\]]*\])?\s*>)*"

TYPED_COLUMNS = [
    "release_id", "title", "artists", "labels", "genres", "styles", "country", "released",
    "master_id", "data_quality", "received_at",
]


def _joined(items: Column) -> Column:
    """Items joined by ', '; NULL for a missing or empty list."""
    joined = F.array_join(items, ", ")
    return F.when(F.size(F.filter(items, lambda x: x.isNotNull())) > 0, joined)


def parse_records(raw: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``_x`` (the parsed element) and ``_good`` (whether the record is usable)."""
    # The parser reads the first element only, so what stands beside it is checked here: a prologue may
    # come before the root, and comments, processing instructions or white space after it, but no text and no
    # second element. White space may stand before the end of a closing tag.
    element = F.regexp_replace(F.col(record_col), PROLOGUE, "")
    parsed = raw.withColumn("_x", F.from_xml(element, RELEASE_LAYOUT, PARSE_OPTIONS))
    markup = F.rtrim(F.regexp_replace(element, r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>", ""))
    markup = F.regexp_replace(markup, r"</release\s+>", "</release>")
    markup = F.regexp_replace(markup, r"\s+\z", "")
    closed_once = F.instr(markup, "</release>") == F.length(markup) - len("</release>") + 1
    root_ok = markup.rlike(r"\A<release[\s/>]") & (closed_once | markup.rlike(r"\A<release(\s[^<>]*)?/>\z"))
    number = F.trim(F.col("_x._id"))
    id_ok = number.rlike(r"\A\s*[+-]?[0-9]+\s*\z") & number.try_cast("bigint").isNotNull()
    good = F.col("_x._corrupt_record").isNull() & root_ok & F.coalesce(id_ok, F.lit(False))
    return parsed.withColumn("_good", F.coalesce(good, F.lit(False)))


def typed_releases(parsed: DataFrame) -> DataFrame:
    """Typed rows of good records, one per record (repeats and versions still present)."""
    return typed_columns(parsed.where("_good"))


def typed_columns(parsed: DataFrame, *extra: str) -> DataFrame:
    """The typed release columns of every parsed record (meaningful for good records only),
    plus ``record_no`` and any extra columns asked for."""
    x = F.col("_x")
    master = F.trim(x["master_id"]["_VALUE"])
    return parsed.select(
        F.trim(x["_id"]).try_cast("bigint").alias("release_id"),
        x["title"].alias("title"),
        _joined(x["artists"]["artist"]["name"]).alias("artists"),
        _joined(x["labels"]["label"]["_name"]).alias("labels"),
        _joined(x["genres"]["genre"]).alias("genres"),
        _joined(x["styles"]["style"]).alias("styles"),
        x["country"].alias("country"),
        F.when(F.length(x["released"]) > 0, x["released"]).alias("released"),
        F.when(master.rlike(r"\A[+-]?[0-9]+\z"), master.try_cast("bigint")).alias("master_id"),
        x["data_quality"].alias("data_quality"),
        F.col("received_at"),
        F.col("record_no"),
        *extra,
    )


def newest_versions(typed: DataFrame) -> DataFrame:
    """One row per release id: the version with the latest received_at, ties by the larger
    record_no; ``record_no`` is kept so versions from different batches can be merged again."""
    payload = [c for c in TYPED_COLUMNS if c not in ("release_id", "received_at")]
    newest = typed.groupBy("release_id").agg(
        F.max(F.struct("received_at", "record_no", *payload)).alias("_v")
    )
    return newest.select("release_id", "_v.*")


def newest_per_release(typed: DataFrame) -> DataFrame:
    """One row per release id with the typed columns of its newest version."""
    return newest_versions(typed).select(*TYPED_COLUMNS)


def _link(kind: str, item: Column, entity: str, name: str, catno: Column) -> Column:
    text = lambda c: F.when(F.length(c) > 0, c)
    number = F.trim(item[entity])
    return F.struct(F.lit(kind).alias("kind"), F.when(number.rlike(r"\A[+-]?[0-9]+\z"), number.try_cast("bigint")).alias("entity_id"),
                    text(item[name]).alias("name"), text(catno).alias("catno"))


def release_links(parsed: DataFrame) -> DataFrame:
    """The artists and labels of each release's newest version, by id: one row per element, with its place among those of its kind.

    Only what links need is grouped, so the text of a record stays where it is."""
    artists, labels = F.col("_x.artists.artist"), F.col("_x.labels.label")
    no_catno = F.lit(None).cast("string")
    newest = parsed.where("_good").select(
        F.trim("_x._id").try_cast("bigint").alias("release_id"), F.struct("received_at", "record_no").alias("at"),
        F.struct(F.transform(artists, lambda x: _link("artist", x, "id", "name", no_catno)).alias("artists"),
                 F.transform(labels, lambda x: _link("label", x, "_id", "_name", x["_catno"])).alias("labels")).alias("links"),
    ).groupBy("release_id").agg(F.max_by("links", "at").alias("links"))
    every = [newest.select("release_id", F.posexplode(f"links.{kind}").alias("place", "link")) for kind in ("artists", "labels")]
    return every[0].unionByName(every[1]).select(
        "release_id", "link.kind", (F.col("place") + 1).cast("bigint").alias("position"), "link.entity_id", "link.name", "link.catno")


def version_history(typed: DataFrame) -> DataFrame:
    """The versions of each release: neighbouring records of equal content, in order of receipt, are one version.

    ``valid_to`` is the next version's ``valid_from``, NULL for the last. Copies of a record count once."""
    content = [c for c in TYPED_COLUMNS if c not in ("release_id", "received_at")]
    ordered = Window.partitionBy("release_id").orderBy("received_at", "record_no")
    records = typed.dropDuplicates(["record_no"]).withColumn("_content", F.struct(*content))
    begins = F.row_number().over(ordered).eqNullSafe(1) | ~F.lag("_content").over(ordered).eqNullSafe(F.col("_content"))
    version = F.sum(F.col("_begins").cast("bigint")).over(ordered)
    versions = records.withColumn("_begins", begins).withColumn("version", version).groupBy("release_id", "version").agg(
        F.min("received_at").alias("valid_from"), F.count(F.lit(1)).alias("n_records"), F.any_value("_content").alias("_content"))
    following = F.lead("valid_from").over(Window.partitionBy("release_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select("release_id", "version", "valid_from", "valid_to", "n_records", "_content.*")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Records that cannot become a typed row, one per record number."""
    return parsed.where(~F.col("_good")).select("record_no", "source_file", "received_at").distinct()
