import os

from pyspark.sql import functions as F

from stridekit.llm import toxicity

SCHEMA = "doc_id long, text string, toxicity string, density int"


def test_folding_and_harmless_phrases():
    entries = toxicity.Lexicon((("idiot", 5.0), ("trash", 5.0), ("trash can", 0.0))).entries
    plain = toxicity.weight_density("What an idiot he is", entries)
    assert plain > 0
    for disguised in ("What an 1d10t he is", "What an іdіоt he is", "What an id​iot he is",
                      "What an IDIOT he is"):
        assert toxicity.weight_density(disguised, entries) == plain
    assert toxicity.weight_density("What a trash can it is", entries) == 0
    assert toxicity.weight_density("What trash cans they are", entries) == 0
    assert toxicity.weight_density("What utter trash it is", entries) == plain
    assert toxicity.weight_density("You trash cannot read", entries) > 0
    assert toxicity.weight_density("a trash can, idiot!", entries) > 0
    assert toxicity.weight_density(None, entries) == toxicity.weight_density("", entries) == 0


def test_learns_words_from_labels(spark):
    # Made-up words: only "zorgle" and its compounds are labelled toxic.
    rows = [(n, f"the weather report number {n} " + ("zorgler" if n % 4 == 0 else "sunny"), "x", n)
            for n in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", F.expr("if(doc_id % 4 = 0, 1, 0)").alias("toxic"))
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {n for n in range(80) if n % 4}
    lexicon = toxicity.learn_lexicon(docs, labels)
    odd = spark.createDataFrame([(1, None, "a", 1), (None, "", "a", 1), (3, "a zorglest day", "a", 1),
                                 (3, "a zorglest day", "a", 1)], SCHEMA)
    scores = [r.toxicity for r in toxicity.score_toxicity(odd, lexicon).orderBy("toxicity").collect()]
    assert scores[:2] == [0, 0] and scores[2] == scores[3] >= 0.7
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
    assert toxicity.learn_lexicon(docs, labels.limit(0)).density > 0


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = toxicity.toxic_documents(spark, folder).where("held_out")
    both = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    hits, flagged, toxic = both.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"),
                                    F.sum("toxic")).first()
    assert hits / flagged > 0.9 and hits / toxic > 0.85
