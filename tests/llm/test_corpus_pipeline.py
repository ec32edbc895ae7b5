"""All stages of the corpus pipeline on made-up documents with repeated ids, missing ids and clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = ("river mountain garden window letter teacher morning market bridge winter summer village kitchen forest island "
         "doctor paper music road station evening child animal story house water bread stone field cloud").split()
INSULTS = "idiot moron scum trash loser".split()            # made up for the test


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labelled documents; good prose from id 0 on, junk from 1000 on, insults from 2000 on."""
    draw, folder = random.Random(2), str(tmp_path_factory.mktemp("tables"))
    prose = lambda n: ". ".join(" ".join(draw.choice(WORDS) for _ in range(9)).capitalize() for _ in range(n)) + "."
    rows = [(i, prose(8), 1, 0) for i in range(300)]
    rows += [(1000 + i, " ".join(draw.choice(("$$$", "###", "|||", "Click", "&&", "***")) for _ in range(60)), 0, 0) for i in range(150)]
    rows += [(2000 + i, f"{prose(4)} You {draw.choice(INSULTS)}, you {draw.choice(INSULTS)} {draw.choice(INSULTS)}! {prose(3)}", 1, 1) for i in range(150)]
    rows += [(5, prose(8), 1, 0), (None, prose(8), 1, 0), (None, prose(8), 1, 0)]       # other texts under a used id, and without one
    rows += [(3, rows[3][1], 1, 0), (5, rows[7][1], 1, 0), (None, rows[8][1] + " And more.", 1, 0)]      # copies
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    clashing = {"score": 7.5, "predicted": "p", "had_text": 1, "document": "d", "statistics": 2, "kept": "k", "component_id": 3}
    docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("bigint").alias("n_chars"),
                *[F.lit(v).alias(k) for k, v in clashing.items()]).write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "quality", "toxic").write.parquet(f"{folder}/labels.parquet")
    return folder, clashing


def test_every_stage_keeps_unique_texts_and_all_columns(spark, tables):
    folder, clashing = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.text for r in docs.where("coalesce(doc_id, 0) < 1000").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
        rows = kept.collect()
        assert {tuple(r[c] for c in clashing) for r in rows} == {tuple(clashing.values())}, name
        if name == "quality classifier":
            assert good <= {r.text for r in rows} and not any("###" in r.text for r in rows)
        docs = spark.createDataFrame(rows, docs.schema)
        if name == "toxicity":
            assert good <= {r.text for r in rows} and sum((r.doc_id or 0) >= 2000 for r in rows) < 15
        if name == "near duplicates":
            texts = [r.text for r in rows if (r.doc_id or 0) < 1000]
            # One row per text; of the text with an addition, one of both.
            assert len(texts) == len(set(texts)) == len(good) - 1 and set(texts) < good
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_the_whole_pipeline_packs_what_remains(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0])
    assert 300 <= packed.where("piece = 0").count() < 330
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
