"""The corpus pipeline on a small made-up folder with odd rows."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_odd_rows(spark, scratch):
    own = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(12)]
    rows = [(i, own[i], "en", f"s{i % 3}", len(own[i])) for i in range(12)]
    rows += [(20, own[0], "en", "s0", 5), (None, "no id at all", None, None, None), (30, None, None, "s1", None), (31, "", None, "s1", 0), (2, own[2], "en", "s2", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    documents = spark.read.parquet(f"{scratch}/documents.parquet")
    for start in (documents, documents.limit(0)):
        docs = start
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            place = f"{scratch}/{start is documents}-{number}"
            stage(spark, docs, scratch).write.parquet(place)
            docs = spark.read.parquet(place)
            if number < 4:
                assert docs.columns == documents.columns
                found = {r.doc_id for r in docs.collect()}
                assert found == (({*range(12), None, 30, 31} | ({20} if number < 2 else set())) if start is documents else set())
        assert (docs.count() > 0) == (start is documents)
