"""The pipeline as a whole, on the smallest documents."""

import corpus_pipeline
from usagelens.llm.text import documents


def test_stages_keep_columns_and_shrink(spark, sf0001):
    docs = documents(spark, sf0001)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert 0 < kept.count() <= docs.count() and kept.exceptAll(docs).count() == 0
        docs = kept


def test_run_gives_the_mix(spark, sf0001):
    mix = corpus_pipeline.run(spark, sf0001)
    words, texts = mix.selectExpr("sum(n_words)", "count(distinct doc_id)").first()
    assert words > 0 and 0 < texts <= documents(spark, sf0001).count()
