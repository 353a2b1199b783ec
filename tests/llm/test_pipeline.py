"""The corpus pipeline, stage by stage and as a whole, on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from marketlens.llm.jobs import quality_selection

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, importance string, hits long"
PASSAGE = "this is the made up question that only one benchmark item asks of its readers"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, texts with a word that the labels reject, a copy, a benchmark passage, a made-up address, and odd rows."""
    draw = random.Random(8)
    path = tmp_path_factory.mktemp("corpus")
    texts = {k: " ".join(draw.choice(["river", "stone", "cloud", "grass", "light"]) + draw.choice("abcdefghij") for _ in range(60)) for k in range(400)}
    texts |= {k: f"{t} rubbish" for k, t in texts.items() if k % 5 == 0}
    texts |= {401: texts[1], 402: f"{texts[2]} {PASSAGE} {texts[3]}", 403: f"{texts[4][::-1]} write to someone@mail.example.com", 404: "", 405: None}
    rows = [(k, t, "en", "made up", len(t or ""), "own", 7) for k, t in texts.items()] + [(None, texts[6][::-1], None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 > 0), 0) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_keep_the_columns_of_the_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema == docs.schema and {(r.importance, r.hits) for r in left.collect()} == {("own", 7), (None, None)}
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {r.doc_id for r in stages["quality"](spark, docs, folder).collect()}
    assert not [k for k in range(0, 400, 5) if k in kept] and len([k for k in range(400) if k % 5 and k in kept]) > 310
    kept = {r.doc_id for r in stages["near duplicates"](spark, docs, folder).collect()}
    assert 1 in kept and 401 not in kept and None in kept
    kept = {r.doc_id for r in stages["benchmark passages"](spark, docs, folder).collect()}
    assert len(kept) == 405 and 402 not in kept
    masked = {r.doc_id: r for r in stages["personal data"](spark, docs, folder).collect()}
    assert masked[403].text.endswith("write to <email>") and masked[403].n_chars == len(masked[403].text)


def test_run(spark, folder):
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert 401 not in encoded and 402 not in encoded and 5 not in encoded and len(encoded) > 300
    assert all(r.exact and len(r.ids) == 4 * r.n_tokens for r in encoded.values())


def test_rejected_texts_are_rare_among_those_kept(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    kept = {r.doc_id for r in quality_selection(spark, data).collect()}
    sides: dict[bool, list[bool]] = {True: [], False: []}
    for r in labels.collect():
        sides[r.quality == 1 and r.toxic == 0].append(r.doc_id in kept)
    assert sum(sides[True]) > 0.95 * len(sides[True]) and sum(sides[False]) < 0.4 * len(sides[False])
