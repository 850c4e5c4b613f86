"""The stages of the corpus pipeline in a row."""

from __future__ import annotations

import os

import corpus_pipeline
from shoplake.llm.common import stored


def test_stages_keep_their_columns_and_take_effect(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "test-corpus")
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns, name
    assert counts[0] > counts[1] >= 0.75 * counts[0]  # about one document in seven is junk
    assert counts[2] == counts[1] and counts[3] < counts[2]
    assert docs.where("length > 2048 or offset + length > 2048").count() == 0
