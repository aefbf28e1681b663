"""Quality scores: held-out accuracy, and texts or labels that are missing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from viewpulse.llm.jobs import quality_scores
from viewpulse.llm.quality import fit_neighbours, labelled_sample, score_texts


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    judged = quality_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels.where("quality is not null"), "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert len(right) == 2 and all(r["right"] >= 0.85 for r in right), right


def test_missing_texts_and_labels(spark):
    documents = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "some words here", 5), (3, "some words here", 5), (4, "x" * 500_000, 5)],
                                      "doc_id long, text string, score int")
    labels = spark.createDataFrame([(3, 1), (4, 0), (2, None)], "doc_id long, quality int")
    model = fit_neighbours(labelled_sample(documents, labels, "quality", F.lit(True)))
    got = score_texts(documents.drop("score"), model).collect()
    assert len(got) == 5 and all(0 <= r["score"] <= 1 for r in got)
    assert {r["doc_id"] for r in got if r["score"] >= 0.5} >= {3}
    nothing = fit_neighbours(labelled_sample(documents, labels.limit(0), "quality", F.lit(True)))
    assert {r["score"] for r in score_texts(documents, nothing).collect()} == {0.5}
    assert score_texts(documents.limit(0), model).count() == 0


def test_texts_that_differ_only_in_their_words(spark):
    """Made-up articles and spam with the same sentences, lengths and punctuation."""
    rng = random.Random(1)
    common = "the of a and in to is with for that from this which was are on by it as at".split()
    topics = ["cheap casino bonus click winner credit pills offer discount lottery buy prize loan guaranteed unlimited".split(),
              "research history measured careful evidence library method result describes century museum species climate paper".split()]

    def text(label: int) -> str:
        return " ".join(" ".join(rng.choice(common if rng.random() < 0.6 else topics[label]) for _ in range(rng.randrange(8, 15))).capitalize() + "."
                        for _ in range(rng.randrange(4, 9)))

    frame = spark.createDataFrame([(i, text(i % 2), i % 2) for i in range(400)], "doc_id long, text string, label int")
    model = fit_neighbours(frame.where("doc_id < 200"))
    got = score_texts(frame.where("doc_id >= 200"), model, keep=("label",)).collect()
    assert sum((r["score"] >= 0.5) == r["label"] for r in got) >= 0.9 * len(got)
