"""The corpus pipeline on a small made-up corpus."""
import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    # texts, labels and the credential are made up for the test
    clean = [" ".join(f"w{(i * 37 + k * k) % 997}" for k in range(60)) for i in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(clean)]
    rows += [(100 + i, f"{t} vileword vileword", "en", "s1", 0) for i, t in enumerate(clean[::-1][:20])]
    rows += [(200, clean[5] + " more", "en", "s2", 0), (201, "token = 'q8Zr71LmXw0pTt' " + " ".join(f"u{k}" for k in range(30)), "en", None, 0),
             (202, None, None, None, None), (None, "no id", "en", "s0", 5)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], int(100 <= r[0] < 120)) for r in rows[:80]], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["toxicity"]) == {*range(60), 200, 201, 202, None}
    assert set(kept["minhash_near_dedup"]) == {*range(60), 201, 202, None}
    assert "<secret>" in kept["secret_scans"][201] and kept["secret_scans"][3] == clean[3]
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "n_tokens", "token_ids"]


def test_different_texts_under_one_id_stay(spark):
    # made-up texts
    a, b, c = (" ".join(f"{w}{k}" for k in range(30)) for w in "abc")
    rows = [(1, a), (1, b), (1, b), (2, b + " more"), (3, c), (4, c), (5, a), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = [(r["doc_id"], r["text"][0]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(t for i, t in kept if i is not None) == ["a", "b", "c"]
    assert (3, "c") in kept and (None, "a") in kept and len(kept) == 4
