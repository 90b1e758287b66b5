"""The whole pipeline on a small folder of tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert docs.columns == columns
            sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-1] > sizes[0] // 2
    assert docs.select("doc_id").distinct().count() == sizes[-1]
