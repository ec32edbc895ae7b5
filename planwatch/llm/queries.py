"""Jobs over the ``documents``, ``pages`` and ``embeddings`` tables of a folder.

Each function takes the session and the folder, applies one operator to the whole table, and
returns its result with the columns that its docstring lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.llm.bpe import encode_digests
from planwatch.llm.frames import materialize
from planwatch.llm.language_model import score_texts
from planwatch.llm.near_duplicates import near_duplicate_groups
from planwatch.llm.packing import pack, tokenized_pieces
from planwatch.llm.periodic_runs import find_periodic_runs
from planwatch.llm.quality import describe_texts, score_quality, train_quality
from planwatch.llm.quality_rules import apply_quality_rules
from planwatch.llm.repeated_lines import remove_repeated_lines
from planwatch.llm.secrets import find_secrets
from planwatch.llm.toxicity import score_toxicity, train_toxicity
from planwatch.llm.top_k import exact_top_k, quantize
from planwatch.llm.url_filter import judge_urls

SEQUENCE_TOKENS = 2048

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
# Sites of advertising, betting and the like, under each of the test domains.
BLOCKED_SITES = tuple(f"{name}.example.{top}" for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
                      for top in ("com", "net", "org"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def part_of(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` equal shares, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """BPE ids of every text, encoded and decoded: ``n_tokens`` and digests of both."""
    return encode_digests(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), ["doc_id"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to, and which document of it stays."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts of known forms, a digest of their spans, and all spans as text."""
    found = find_secrets(_table(spark, folder, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"), written("secrets").alias("spans"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, BLOCKED_SITES, ["page_id"])


def quality_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every text, and whether it passes the quality rules."""
    return apply_quality_rules(_table(spark, folder, "documents"), ["doc_id"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learnt from the labelled documents that aren't held out."""
    docs, held_out = _table(spark, folder, "documents"), part_of("doc_id", 3, 1)
    model = train_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return exact_top_k(quantize(_table(spark, folder, "embeddings")), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text under models learnt from the documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~part_of("doc_id", 7, 2)).alias("trains"))
    return score_texts(docs, "trains", ["doc_id", "trains"]).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens: the place of every piece."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of ``SEQUENCE_TOKENS``."""
    pieces = tokenized_pieces(docs, _tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, keep=["doc_id"])
    return pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, learnt from the labelled documents that aren't held out."""
    held_out = part_of("doc_id", 5, 0)
    described = materialize(describe_texts(_table(spark, folder, "documents"), ["doc_id"]), "statistics")
    model = train_quality(described, _table(spark, folder, "labels").where(~held_out))
    return score_quality(described, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one also holds: counts, and a digest of what stays."""
    return remove_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = find_periodic_runs(docs, ["doc_id"]).withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), more))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
