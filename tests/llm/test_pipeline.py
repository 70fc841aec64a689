"""The corpus pipeline on a small table, stage by stage."""


import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    assert not docs.where(r"text rlike '[a-z]@[a-z0-9]+[.]'").count()
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_on_odd_rows(spark, sf001):
    good = " ".join(f"word{i}" for i in range(80))
    leaked = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    rows = [(None, good, "en", "s", 1), (1, None, None, None, None), (2, "", "en", "s", 0), (3, good, "en", "s", 1), (3, good, "en", "s", 1),
            (None, f"{good[::-1]} {leaked}", "en", "s", 1), (4, " ".join(f"other{i}" for i in range(90)) + " jo@example.com", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept) == [3, 4]
    assert all(r.n_chars == len(r.text) for r in kept)
    assert corpus_pipeline.sequence_packing(spark, docs, sf001).count() == 2


def test_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0
