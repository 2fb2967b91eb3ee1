from __future__ import annotations

import random

from pyspark.sql import functions as F

from civload.llm.language import fit, keep_identified, predict

LETTERS = {"aa": "abcde ", "bb": "vwxyzé "}


def test_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(k, "".join(rng.choice(LETTERS[lang]) for _ in range(rng.randrange(20, 900))), lang)
            for k, lang in enumerate(["aa", "bb"] * 150)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    net = fit(table.filter("doc_id < 200"))
    judged = table.filter("doc_id >= 200").select("lang", predict(net, F.col("text")).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in judged) >= 0.95 * len(judged)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("abcab" * 9000,)], "text string")
    said = [tuple(r["p"]) for r in odd.select(predict(net, F.col("text")).alias("p")).collect()]
    assert said[:3] == [("und", 0.0)] * 3 and said[3][0] == "aa" and 0.5 < said[3][1] <= 1


def test_rejects_only_texts_without_letters(spark):
    table = spark.createDataFrame([(1, "abc", "aa"), (2, "12", None), (3, None, "aa"), (4, "é", None)],
                                  "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_identified(table).collect()) == [1, 4]
    assert keep_identified(table.limit(0)).count() == 0


def test_texts_without_any_label_are_kept(spark):
    table = spark.createDataFrame([(1, "abc", None), (2, "12", None), (3, None, None), (4, "é", None)],
                                  "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_identified(table).collect()) == [1, 4]


def test_keeps_the_wanted_languages_by_prediction(spark):
    rng = random.Random(5)
    rows = [(k, "".join(rng.choice(LETTERS[lang]) for _ in range(300)), lang if k < 200 else None)
            for k, lang in enumerate(["aa", "bb"] * 150)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r["doc_id"] for r in keep_identified(table, ["aa"]).collect()}
    assert len(kept ^ set(range(0, 300, 2))) <= 6
    labelled = keep_identified(table)
    assert labelled.columns == table.columns and labelled.count() == 300
    right = [r["lang"] == ["aa", "bb"][r["doc_id"] % 2] for r in labelled.collect()]
    assert sum(right) >= 297
