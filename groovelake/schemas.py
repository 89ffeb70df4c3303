"""Declared schemas of the catalogue tables and the derived warehouse tables.

Schemas are fixed and declared, never inferred: a scan applies them so that a missing column
reads as NULL instead of silently changing a table's shape, and the ingest checks compare them
with what the files actually hold.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

_TYPES = {"long": LongType(), "string": StringType(), "timestamp_ntz": TimestampNTZType()}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, _, kind = item.strip().partition(" ")
        fields.append(StructField(name, _TYPES[kind or "string"], True))
    return StructType(fields)


# Catalogue tables as an ingestion run delivers them (columns in stored order).
CATALOGUE = {
    "artists": _schema(
        "artist_id long, name, realname, profile, data_quality, urls, namevariations, aliases"
    ),
    "artist_aliases": _schema("artist_id long, alias_id long, alias_name"),
    "artist_memberships": _schema("group_id long, group_name, member_id long, member_name"),
    "record_labels": _schema(
        "label_id long, name, profile, contact_info, data_quality, parent_label_id long, "
        "parent_label_name, urls_csv, sublabel_ids_csv, sublabel_names_csv"
    ),
    "masters": _schema(
        "master_id long, main_release_id long, title, year long, master_artists, "
        "master_artist_ids, genres, styles, data_quality"
    ),
    "releases": _schema(
        "release_id long, master_id long, title, artists, labels, label_catnos, country, "
        "formats, genres, styles, credits_flat, status, released, data_quality, format_qtys, "
        "format_texts, format_descriptions, identifiers_flat"
    ),
    "collection_entries": _schema(
        "instance_id long, release_id long, title, artists, labels, year long, formats, genres, "
        "styles, date_added, rating long"
    ),
    "release_xml": _schema(
        "source_file, record_no long, received_at timestamp_ntz, record"
    ),
    "label_release_counts": _schema("label_norm, label_name_sample, n_total_releases long"),
}
CATALOGUE["releases_prev"] = CATALOGUE["releases"]
CATALOGUE["record_labels_next"] = CATALOGUE["record_labels"]

# Derived warehouse tables built from a run's artists and releases.
WAREHOUSE = {
    "artist_name_map": _schema("norm_name, artist_id long"),
    "release_artists": _schema("release_id long, artist_norm"),
    "release_labels": _schema("release_id long, label_name, label_norm"),
    "label_release_counts": _schema("label_norm, label_name_sample, n_total_releases long"),
    "release_styles": _schema("release_id long, style, style_norm"),
    "release_genres": _schema("release_id long, genre, genre_norm"),
}

# Key column of each entity table.
ENTITY_KEYS = {
    "artists": "artist_id",
    "record_labels": "label_id",
    "masters": "master_id",
    "releases": "release_id",
    "collection_entries": "instance_id",
}


def sql_type_name(dtype) -> str:
    """Name of a column type as SQL writes it (bigint, string, timestamp_ntz)."""
    return dtype.simpleString()
