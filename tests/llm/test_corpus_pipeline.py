import os

from corpus_pipeline import STAGES, run
from stridekit.llm.near_duplicates import link_documents
from stridekit.sources.files import stage


def test_stages_one_by_one(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = original = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    results = {}
    for name, function in STAGES:
        docs = results[name] = stage(spark, function(spark, docs, folder), name)
        if name != STAGES[-1][0]:
            assert docs.dtypes == original.dtypes
    ids = {name: {r.doc_id for r in result.select("doc_id").collect()} for name, result in results.items()}
    everything = {r.doc_id for r in original.select("doc_id").collect()}
    gone = everything - ids["toxicity"]
    clean = [i for i in everything if labels.get(i) == 0]
    assert gone and len(gone & set(clean)) <= 0.02 * len(clean)
    assert ids["line_dedup"] == ids["toxicity"]
    groups = link_documents(results["line_dedup"]).collect()
    assert ids["near_duplicates"] == {r.component_id for r in groups}
    assert ids["source_mix"] < ids["near_duplicates"]
    assert results["tokens"].where("not round_trip").count() == 0
    assert results["tokens"].count() == results["source_mix"].count()


def test_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert run(spark, folder).where("round_trip").count() > 0
