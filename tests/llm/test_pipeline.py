"""The corpus pipeline from raw documents to packed sequences."""

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, small, tmp_path):
    good = spark.read.parquet(f"{small}/documents.parquet").where("lang = 'en' and text is not null").orderBy("doc_id").collect()
    prose = [r.text for r in good if len(r.text.split()) > 80 and not any(mark in r.text for mark in ("***", "|", "!!", '"'))]
    prose = list(dict.fromkeys(prose))[:40]
    # A made-up credential, copies, a near copy and texts without content.
    secret = prose[1] + ' token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    rows = [(i, text) for i, text in enumerate([prose[0], secret, *prose[2:]])]
    rows += [(100, prose[0]), (101, prose[2] + " more"), (102, None), (103, ""), (104, "short"), (5, prose[5])]
    docs = [(doc_id, text, "en", f"s{i % 5}", "x", None) for i, (doc_id, text) in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, `meta.url` string, document int"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))

    kept = spark.createDataFrame(docs, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), "test-stage")
        assert kept.columns == docs_columns(schema), name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert not texts.keys() & {100, 101, 102, 103, 104} and len(texts) >= 0.8 * len(prose)
    assert 1 not in texts or "[SECRET]" in texts[1]
    placed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(placed["doc_id"]) == texts.keys()


def docs_columns(schema):
    return [field.strip().rsplit(" ", 1)[0].strip("`") for field in schema.split(",")]
