"""The corpus pipeline over a small corpus."""

from pyspark.sql import functions as F

import corpus_pipeline
from lotline.llm import jobs, mixing
from lotline.llm.tables import ship_package


def test_stages_pass_documents_on(spark, sf_small):
    docs = jobs.table(spark, sf_small, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, sf_small).persist()
        assert docs.columns == columns and 0 < docs.count()
        if name != "source mixing":
            assert docs.count() <= before
        before = docs.count()
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0


def test_run_returns_the_packed_mixture(spark, sf_small):
    out = corpus_pipeline.run(spark, sf_small)
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    ends = [(r.start, r.start + r.n_tokens) for r in out.orderBy("start").collect()]
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))


def test_documents_without_an_id_or_sharing_one_stay(spark):
    # All texts are made up.
    ship_package(spark)
    a, b, c, d, e = (" ".join(f"{name}{k}" for k in range(200)) for name in "abcde")
    rows = [(None, a), (None, b), (7, c), (7, d), (3, e), (9, e), (None, e), (None, a)]
    docs = spark.createDataFrame([(k, t, "s") for k, t in rows], "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    want = sorted([(None, a), (None, b), (7, c), (7, d), (3, e)], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == want
    mixed = mixing.mixed_documents(kept, block=4).collect()  # one source: every word once
    assert sorted(((r.doc_id, r.text) for r in mixed), key=str) == want


def test_stages_keep_columns_that_share_a_working_name(spark, sf_small):
    names = ["keep", "threshold", "perplexity", "_row", "_words", "_copy", "_pieces"]
    docs = jobs.table(spark, sf_small, "documents").withColumns({n: F.lit(f"own {n}") for n in names})
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, sf_small)
    seen = docs.select(names).distinct().collect()
    assert [r.asDict() for r in seen] == [{n: f"own {n}" for n in names}]
