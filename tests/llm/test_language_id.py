"""The language network is accurate on texts it has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from streakwise.llm import staging
from streakwise.llm.language_id import document_languages, fit, identify


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = staging.documents(spark, folder).select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 200 and right > 0.97


def test_odd_texts(spark, texts):
    labelled = texts([(i, w * 30, k) for i, (w, k) in enumerate([("the cat ", "en"), ("été ", "fr")] * 20)], ", lang string")
    model = fit(labelled)
    docs = texts([(1, None), (2, ""), (3, "12 !?"), (4, "é"), (5, "the cat " * 50_000), (5, "the")])
    got = sorted((r["doc_id"], r["lang_pred"]) for r in identify(docs, model).collect())
    assert got[:4] == [(1, "und"), (2, "und"), (3, "und"), (4, "fr")] and got[4][1] == got[5][1] == "en"
    assert identify(docs, None).where("lang_pred <> 'und' or score <> 0").count() == 0
    assert fit(labelled.where("false")) is None
    assert identify(texts([]), model).count() == 0
