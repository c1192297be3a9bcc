"""The corpus pipeline from documents to sequences, and the jobs over whole tables."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from churnlake.llm import copies, language, neighbours, quality, scoring


@pytest.fixture(scope="module")
def stages(spark, tiny_dir):
    """What every stage returns, each fed with the result of the one before."""
    docs, out = spark.read.parquet(f"{tiny_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        out.append(docs)
        docs = stage(spark, docs, tiny_dir).checkpoint()
    return [*out, docs]


def test_stages_keep_their_promises(spark, tiny_dir, stages):
    docs, good, known, single, clean, packed = stages
    assert good.columns == known.columns == single.columns == clean.columns == docs.columns
    ids = [{r.doc_id for r in s.select("doc_id").collect()} for s in stages]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:])) and ids[4] == ids[5]
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tiny_dir}/labels.parquet").collect()}
    share = lambda kept, mark: np.mean([i in kept for i in ids[0] if labels.get(i) == mark])
    assert share(ids[1], 1) > 0.9 and share(ids[1], 0) < 0.2
    groups = neighbours.similar_documents(known).toPandas()
    assert ids[3] == set(groups["component_id"])
    assert all(r.n_chars == len(r.text) for r in clean.filter("text is not null").select("text", "n_chars").collect())


def test_sequences_are_gapless_and_hold_whole_documents(stages):
    pieces = stages[-1].toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces["offset"] + pieces["length"]
    before = ends.groupby(pieces["sequence_id"]).shift(fill_value=0)
    assert (pieces["offset"] == before).all() and ends.max() <= 1024
    long = pieces.groupby("doc_id")["length"].agg(["sum", "size"])
    assert (long["size"] == np.ceil(long["sum"] / 1024)).all()


def test_run_returns_the_last_stage(spark, tiny_dir, stages):
    found = corpus_pipeline.run(spark, tiny_dir)
    assert found.columns == stages[-1].columns and found.count() == stages[-1].count()


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path, tiny_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("job,folds,fold", [(language.identified_documents, 5, 0), (quality.rated_documents, 3, 1), (scoring.scored_documents, 7, 2)])
def test_held_out_documents(spark, tiny_dir, job, folds, fold):
    rows = job(spark, tiny_dir).select("doc_id", "held_out").collect()
    assert len(rows) == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)


def test_every_document_has_one_copy_group(spark, tiny_dir):
    found = copies.copied_documents(spark, tiny_dir).toPandas()
    assert found["doc_id"].is_unique and found["kept"].sum() == found["text_sha256"].nunique() < len(found)
