"""A training corpus from raw documents: clean, free of near copies and secrets, and packed.

Every stage takes the session, the documents that the stage before it kept, and the folder of the
tables. All but the last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.llm.frames import materialize
from planwatch.llm.near_duplicates import near_duplicate_groups
from planwatch.llm.quality import describe_texts, score_quality, train_quality
from planwatch.llm.queries import pack_documents
from planwatch.llm.secrets import mask_secrets
from planwatch.llm.toxicity import score_toxicity, train_toxicity


def wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in ``document``, where no new column can replace them."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"), "doc_id", "text")


def unwrapped(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents in ``rows`` with the columns of ``docs``."""
    return rows.select("document.*", "text").select(*(f"`{c}`" for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    described = materialize(describe_texts(wrapped(docs)), "described")
    model = train_quality(described, spark.read.parquet(f"{folder}/labels.parquet"))
    return unwrapped(score_quality(described, model).where("predicted = 1"), docs)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifier finds toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return unwrapped(score_toxicity(wrapped(docs), model).where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of similar texts, whatever ids the rows have.

    Rows are numbered for that, since ids may be missing or repeat; the numbers are written so that they hold.
    """
    rows = materialize(wrapped(docs).withColumn("doc_id", F.monotonically_increasing_id()), "numbered")
    copies = near_duplicate_groups(rows).where(~F.col("kept")).select("doc_id")
    return unwrapped(rows.join(copies, "doc_id", "left_anti"), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts; every document stays."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"stage-{number}")
    return docs
