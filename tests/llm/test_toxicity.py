"""Toxicity scores: folding, exception phrases, learned terms and accuracy on held-out documents."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from cardwatch.llm import toxicity as tox


def scores(spark, texts, lexicon):
    model = tox.ToxicityModel(lexicon, -3.0, (1.0, 0.5))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return [r.score for r in docs.orderBy("id").select(tox.toxicity(F.col("text"), model).alias("score")).collect()]


def test_disguised_terms_and_exceptions(spark):
    # Insults are made up for the test.
    lexicon = tox.Lexicon({tox.fold("idiot").strip() + " ": 4.0, tox.fold("clown").strip(): 3.0}, ("class clown",))
    plain, digits, cyrillic, accents, harmless, none, empty, null, inside = scores(
        spark,
        ["you idiot there", "you 1D10T there", "you idіоt there", "you ïdiót there", "the class clown here",
         "nothing at all here", "", None, "you idiots there"],
        lexicon,
    )
    assert plain == digits == cyrillic == accents > 0.5
    assert harmless == none == empty == null == inside < 0.1


def test_terms_behind_any_sign(spark):
    # Insults are made up for the test.
    lexicon = tox.Lexicon({"idiot ": 4.0})
    texts = ["“idiot”", "you—idiot—there", "•idiot", "so…idiot…", "«idiot»", "‘idiot’", "。idiot。", "❤️idiot❤️", "id\u2060iot"]
    assert min(scores(spark, texts, lexicon)) > 0.5
    # Letters and marks of other scripts stay.
    assert tox.fold("हिन्दी 日本 ñandú") == " हिन्दी 日本 nandu "


def test_other_forms_of_letters(spark):
    # Insults are made up for the test.
    lexicon = tox.Lexicon({"idiot ": 4.0})
    texts = ["ｉｄｉｏｔ", "𝐢𝐝𝐢𝐨𝐭", "𝕚𝕕𝕚𝕠𝕥", "ⓘⓓⓘⓞⓣ", "ɪᴅɪᴏᴛ", "1d!ot", "IDIỌT", "ίdιότ", "id|ot!"]
    assert min(scores(spark, texts, lexicon)) > 0.5
    assert tox.fold("Wow! ﬁne… ½") == " wow  fine  i 2 "


def test_longer_texts_need_more_terms(spark):
    lexicon = tox.Lexicon({"idiot ": 4.0})
    short, long = scores(spark, ["one idiot", "one idiot" + " word" * 5000], lexicon)
    assert short > long


def test_learns_from_labels_that_are_not_held_out(spark):
    rng = random.Random(3)
    # Made-up insults: a word and a beginning with changing ends.
    rows, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(500)}x" for _ in range(rng.choice([20, 300]))]
        bad = i % 5 == 0
        if bad:
            for _ in range(2 + len(words) // 60):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblor", "zworf" + rng.choice("abcdefgh") * 3]))
        rows.append((i, " ".join(words), bad))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows + [(None, None, False), (700, "", False)], "doc_id long, text string, held_out boolean")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.id: r for r in tox.score_documents(docs, known).collect()}
    assert len(got) == 602 and got[700].score < 0.5 and not got[None].held_out
    assert all((got[i].score >= 0.5) == bad for i, _, bad in rows)
    # Held-out labels may say anything.
    wrong = known.withColumn("toxic", F.when(tox.held_out("doc_id"), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    again = {r.id: r.score for r in tox.score_documents(docs, wrong).collect()}
    assert all(abs(again[i] - got[i].score) < 1e-9 for i in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert tox.score_documents(docs.limit(0), labels).collect() == []
    assert tox.score_documents(docs, labels.limit(0)).first().score < 0.5


def test_held_out_accuracy_on_the_corpus(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(path, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = tox.score_documents(docs, labels).filter("held_out").join(labels, F.col("id") == F.col("doc_id"))
    rows = scored.select("score", "toxic").collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in rows)
    toxic = [r.score for r in rows if r.toxic]
    assert right / len(rows) > 0.97 and sum(s >= 0.5 for s in toxic) / len(toxic) > 0.85
