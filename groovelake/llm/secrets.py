"""Leaked credentials in a corpus, told from copied examples by how widely they are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import materialise, read_table
from groovelake.llm.spans import beside, count_of, printed, spans

# A value given to a name that says it is secret, an access key id, a long lower-case hexadecimal number.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
# A whole run of key characters that holds a digit; it counts only if its spread says so.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
BASE_KINDS = ("assign", "access", "hex")
# A leaked key travels with a few copies of its document; an example stands in many, be it with many owners or with one.
MAX_OWNERS = 5
MAX_REPOSITORIES = 20


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Find credentials in ``docs`` (doc_id, text, and the columns named as repository and owner).

    One row per row of ``docs``: doc_id; ``base``, the spans that look like secrets by their form; ``added``, opaque
    strings of 20 or more characters with letters and digits beside them that are live; ``spread``, for each span of both,
    by place, how many owners and repositories publish its value; ``n_live`` and ``n_copied``, the spans of either sort.
    A value is copied if more than ``max_owners`` owners or more than ``max_repositories`` repositories publish it, else live.

    Distinct owners and repositories are counted exactly for each value's hash over the whole corpus; a NULL
    counts as one. NULL and empty texts have no spans. Repeated rows are answered each."""
    text = F.coalesce("text", F.lit(""))
    long_enough = lambda value: F.length(value) >= 8
    opaque = lambda value: value.rlike("[A-Za-z]") & ~value.rlike("^[0-9a-f]+$")
    found = materialise(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"),
            F.array_sort(F.concat(spans(text, "assign", 0, ASSIGNED, long_enough, group=1), spans(text, "access", 1, ACCESS_KEY),
                                  spans(text, "hex", 2, HEXADECIMAL))).alias("base"),
            spans(text, "opaque", 3, OPAQUE, opaque).alias("opaque"),
        ).select("row", "doc_id", "repository", "owner", "base", beside(F.col("base"), F.col("opaque"), 3).alias("opaque")), "secret-spans")
    values = found.select("row", "repository", "owner", F.explode(F.concat("base", "opaque")).alias("span")).withColumn(
        "hash", F.sha2("span.value", 256))
    # In a struct, a NULL is counted.
    spread = values.groupBy("hash").agg(F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct(F.struct("repository")).alias("repositories"))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    counts = F.struct("span.start", "span.rank", "owners", "repositories")
    judged = values.join(spread, "hash").groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(live & (F.col("span.kind") == "opaque"), F.col("span")))).alias("added"),
        F.array_sort(F.collect_list(F.when(live | (F.col("span.kind") != "opaque"), counts))).alias("spread"),
        F.count(F.when(live, 1)).alias("n_live"), F.count(F.when(~live, 1)).alias("n_copied"))
    return found.join(judged, "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added"),
        F.coalesce("spread", F.array().cast("array<struct<start:bigint,rank:int,owners:bigint,repositories:bigint>>")).alias("spread"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the secrets in every text of ``documents``, each document a repository of its source.

    ``spread`` holds ``owners:repositories`` for each of ``spans``."""
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *[count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(printed(F.col("base")), 256).alias("base_sha256"),
        printed(F.array_sort(F.concat("base", "added"))).alias("spans"), "n_live", "n_copied",
        F.array_join(F.transform("spread", lambda s: F.concat_ws(":", s["owners"], s["repositories"])), ",").alias("spread"))
