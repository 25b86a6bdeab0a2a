"""The quality classifier on held-out texts, and odd rows."""

from __future__ import annotations

from tradegrid.llm.quality import quality_scores, train_quality


def test_held_out_accuracy_and_odd_rows(make_docs, letters):
    # Made-up junk: every word with a mark behind it, or lists of single words.
    def text(i):
        words = letters(40 + i % 60, i, 500)
        return " ".join(words) if i % 3 else (" | " if i % 2 else "%%% ").join(words)

    docs = make_docs([(i, text(i), "s") for i in range(600)] + [(700, None, "s"), (701, "", "s"), (702, "w " * 100_000, "s")])
    labelled = docs.where("doc_id < 400").selectExpr("doc_id AS id", "text", "IF(doc_id % 50 = 1, NULL, IF(doc_id % 3 = 0, 0, 1)) AS label")
    weights = train_quality(labelled)
    scores = {r["doc_id"]: r["score"] for r in quality_scores(docs, weights).collect()}
    assert len(scores) == 603 and all(0 <= x <= 1 for x in scores.values())
    assert scores[700] == scores[701]
    right = [(scores[i] >= 0.5) == bool(i % 3) for i in range(400, 600)]
    assert sum(right) >= 190
    assert (train_quality(labelled.repartition(5)) == weights).all()


def test_no_rows(make_docs):
    docs = make_docs([(1, "a", "s")])
    weights = train_quality(docs.selectExpr("doc_id AS id", "text", "CAST(NULL AS INT) AS label"))
    assert quality_scores(docs, weights).first()["score"] == 0.5
    assert quality_scores(make_docs([]), weights).count() == 0
