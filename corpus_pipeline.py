"""Turns a table of raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the columns of ``documents``.
``folder`` holds the tables ``labels`` and ``benchmark`` that stages compare with."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import materialise, read_table
from groovelake.llm.line_chunks import drop_repeated_chunks
from groovelake.llm.near_duplicates import near_duplicate_classes
from groovelake.llm.packing import pack_documents
from groovelake.llm.phrases import contamination
from groovelake.llm.quality import GOOD, fit_quality, score_quality


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the number's name, by which decisions are applied.

    Ids are the numbers if every row has one of its own. If some are missing or repeat, the number is a 64-bit hash of the row's file
    and place there, which stay the same whenever Spark reads it; documents that do not come straight from files are then written first."""
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        number = _free_name(docs, "row")
        return docs.withColumn(number, F.col("doc_id")), number
    try:
        source = docs.metadataColumn("_metadata")
        docs.select(source)
    except AnalysisException:
        docs = materialise(docs, "numbered-documents")
        source = docs.metadataColumn("_metadata")
    number = _free_name(docs, "row")
    return docs.withColumn(number, F.xxhash64(source["file_path"], source["row_index"])), number


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines look like those of documents labelled as bad."""
    chain, score = fit_quality(docs, read_table(spark, folder, "labels")), _free_name(docs, "quality")
    return score_quality(docs, chain, score).where(F.col(score) >= GOOD).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of several lines that occur in an earlier document or further up; ``n_chars``, where there is one, follows."""
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(None).alias("none")])
    left = drop_repeated_chunks(docs.select("doc_id", "text", rest.alias("rest")))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[columns.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    rows, number = _numbered(docs)
    classes = near_duplicate_classes(rows.select(F.col(number).alias("doc_id"), "text"))
    return rows.join(classes.where("class_id != doc_id").select(F.col("doc_id").alias(number)), number, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold phrases of the benchmark."""
    rows, number = _numbered(docs)
    found = contamination(rows.select(F.col(number).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias(number)), number, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), "corpus-pipeline")
    return docs
