"""The document pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: The columns of documents, and further ones whose names the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, kept boolean, count string, label string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good documents are made-up words, bad ones made-up junk."""
    rng = random.Random(8)
    good = [f"{a}{b}{c}" for a in ("ka", "mo", "ti") for b in ("ru", "se", "na", "lo") for c in ("m", "t", "s", "nd")]
    texts = {i: " ".join(rng.choices(good, k=80)) for i in range(120)}
    texts |= {200 + i: " ".join(rng.choices(["$$$", "click", "zzz", "1!1"], k=60)) for i in range(60)}
    texts |= {300: texts[3], 301: texts[4] + " end", 302: texts[5][:200] + " " + " ".join(rng.choices(good, k=80)),
              303: " ".join(rng.choices(good, k=20_000)), 304: None, 305: ""}
    rows = [(i, t, ("en", "de", "fr", "es", None)[i % 5], None, len(t or ""), 9, False, "c", "l") for i, t in texts.items()]
    rows += [rows[7], rows[7], (None, texts[8], None, None, None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in texts if i < 300] + [(None, 1, 0), (5000, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_each_stage_takes_what_the_one_before_left(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        left[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: [r.doc_id for r in rows] for name, rows in left.items()}
    good = {i for i, t in texts.items() if t and not 200 <= i < 300}
    assert good <= set(ids["quality"]) and not any(200 <= i < 300 for i in ids["quality"] if i is not None)
    once = ids["near duplicates"]
    assert len(once) == len(set(once)) and good - set(once) == {300, 301}
    cut = {r.doc_id: r for r in left["repeated passages"]}
    assert set(cut) == good - {300, 301} and texts[5][:200].strip() not in cut[302].text
    assert all(r.n_chars == len(r.text) and r.copies == 9 for r in cut.values())
    assert set(ids["language mix"]) <= set(cut)
    assert sum(r.n_tokens for r in left["packing"]) == sum(len(r.text.split()) for r in left["language mix"])


def test_stages_take_empty_tables_and_repeated_rows(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    twice = docs.where("doc_id = 7 or doc_id is null")
    for stage in (corpus_pipeline.cut_repeats, corpus_pipeline.keep_one_of_each):
        assert {r.doc_id for r in stage(spark, twice, folder).collect()} == {7, None} and stage(spark, twice, folder).count() == 2


def test_documents_that_share_a_doc_id_or_have_none_are_kept(spark, corpus, tmp_path):
    folder, texts = corpus
    ids = (1, 1, 1, None, None, 2)
    rows = [(i, texts[10 + k], "en", None, 0, None, None, None, None) for k, i in enumerate(ids)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert sorted(r.text for r in stage(spark, docs, folder).collect()) == sorted(r[1] for r in rows)
    assert {r.text for r in corpus_pipeline.mix_languages(spark, docs, folder).collect()} <= {r[1] for r in rows}
