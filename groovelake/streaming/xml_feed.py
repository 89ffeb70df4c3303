"""Structured Streaming jobs over the XML release feed.

The feed lands as Parquet files of raw records (source_file, record_no, received_at, record) in
a landing folder; both jobs read it with the file source and keep their progress in a
checkpoint folder, so a restart resumes after the last committed micro-batch.

Exactly-once output without a transactional table format: every micro-batch appends rows whose
final value does not depend on how often the batch is written. The arrival counter appends the
batch's count of each (day, record) key, and readers take one count per key and batch, the
largest, and add them up. The release upsert appends the newest version per release of
each batch, and readers keep the newest version per release. A batch replayed after a failure
therefore changes nothing, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groovelake.schemas import CATALOGUE
from groovelake.session import join_path
from groovelake.sources import release_xml as X
from groovelake.sources.catalog import is_missing_path

FEED_SCHEMA = CATALOGUE["release_xml"]
ARRIVALS_SCHEMA = "day date, record_no bigint, n bigint, batch_id bigint"
VERSION_SCHEMA = (
    "release_id bigint, title string, artists string, labels string, genres string, styles string, "
    "country string, released string, master_id bigint, data_quality string, received_at timestamp_ntz, "
    "record_no bigint"
)
QUARANTINE_SCHEMA = "record_no bigint, source_file string, received_at timestamp_ntz"


def read_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """The landing folder as a stream of raw records, oldest files first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _run(query: StreamingQuery, timeout_s: float | None) -> None:
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if finished is False:
        query.stop()
        raise TimeoutError("stream did not finish in time")


# ---- arrivals per day --------------------------------------------------------------------

def start_daily_arrivals(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 8) -> StreamingQuery:
    """Start counting records per arrival day and record number, processing what has landed.

    Each micro-batch appends its own counts, so nothing is kept between batches and a record
    counts however late it comes.
    """
    feed = read_feed(spark, landing_dir, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(F.to_date("received_at").alias("day"), "record_no").agg(F.count(F.lit(1)).alias("n")) \
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(sink_dir)

    return (
        feed.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def run_daily_arrivals(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 8, timeout_s: float | None = None) -> None:
    """Process everything that has landed since the last run, then stop."""
    _run(start_daily_arrivals(spark, landing_dir, sink_dir, checkpoint_dir, max_files_per_trigger), timeout_s)


def daily_arrivals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current result of the arrival counter: rows and distinct records per arrival day."""
    per_record = (
        _read_sink(spark, sink_dir, ARRIVALS_SCHEMA)
        .groupBy("day", "record_no", "batch_id").agg(F.max("n").alias("n"))
        .groupBy("day", "record_no").agg(F.sum("n").alias("n"))
    )
    return per_record.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count("record_no").alias("n_distinct_records"),
    )


# ---- typed releases kept current ---------------------------------------------------------

def start_release_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 8) -> StreamingQuery:
    """Start keeping a typed releases table current from the feed.

    Each micro-batch parses its records once, appends the batch's newest version of every
    release to ``<table>/versions`` and its bad records to ``<table>/quarantine``. The table is read with
    ``current_releases``, which keeps the newest version per release.
    """
    feed = read_feed(spark, landing_dir, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = X.parse_records(batch).persist()
        try:
            X.newest_versions(X.typed_releases(parsed)).write.mode("append").parquet(join_path(table_dir, "versions"))
            X.quarantined(parsed).write.mode("append").parquet(join_path(table_dir, "quarantine"))
        finally:
            parsed.unpersist()

    return (
        feed.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def run_release_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 8, timeout_s: float | None = None) -> None:
    """Process everything that has landed since the last run, then stop."""
    _run(start_release_upsert(spark, landing_dir, table_dir, checkpoint_dir, max_files_per_trigger), timeout_s)


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink folder, or no rows when the stream has not committed a batch yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def current_releases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed releases table as of the last committed micro-batch."""
    return X.newest_per_release(_read_sink(spark, join_path(table_dir, "versions"), VERSION_SCHEMA))


def quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bad records seen by the stream, one row per record number."""
    return _read_sink(spark, join_path(table_dir, "quarantine"), QUARANTINE_SCHEMA) \
        .select("record_no", "source_file", "received_at").distinct()
