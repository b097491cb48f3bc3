"""The corpus pipeline on a few documents made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    words = [f"word{i}" for i in range(400)]
    good = [" ".join(rng.choices(words, k=120)) + "." for _ in range(120)]
    good[7] = good[3] + " again"
    good[9] += " password=abc123def456"  # not a real credential
    noise = [" ".join(w + "%%%" for w in rng.choices(words, k=80)) for _ in range(10)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(good + noise)]
    spark.createDataFrame([*rows, (500, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(0, 125)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == corpus_pipeline.COLUMNS
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(range(120)) <= set(kept[0]) and len(set(kept[0]) & set(range(120, 130))) <= 1
    assert 3 in kept[1] and 7 not in kept[1] and len(kept[1]) == len(kept[0]) - 1
    assert kept[2][9].endswith("[secret]") and kept[2][5] == good[5]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*corpus_pipeline.COLUMNS, "token_ids"] and result.where("length(token_ids) = 0").count() == 0
