import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = docs = spark.read.parquet(f"{root}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == first.columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[0] > left[-1] > left[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == left[-1]
    assert corpus_pipeline.run(spark, root).count() == packed.count()
