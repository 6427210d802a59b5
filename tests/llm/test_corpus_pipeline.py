"""Documents whose ids are null or repeated on their way through the corpus stages."""

import random

import corpus_pipeline


def test_null_and_repeated_ids(spark):
    # Invented text: plain sentences of made-up words.
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(500)]
    plain = [" ".join(rng.choice(words) + ("." if k % 9 == 8 else "") for k in range(80)) for _ in range(60)]
    rows = [(None if i < 3 else i, text, "en", None) for i, text in enumerate(plain)]
    repeated = [rows[0], rows[7], rows[7], (2, plain[9], "en", None)]
    docs = spark.createDataFrame(rows + repeated, "doc_id bigint, text string, lang string, source string")
    good = corpus_pipeline.stored(corpus_pipeline.keep_good_quality(spark, docs, ""), "good")
    assert good.count() == 64
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_first_of_near_duplicates(spark, good, "").collect()]
    want = [(2 if i == 9 else row[0], row[1]) for i, row in enumerate(rows)]
    assert sorted(kept, key=str) == sorted(want, key=str)
