"""Quality of documents that the network has not seen, and the cover of its chunks."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm.quality_net import CHUNK, STEP, ByteNet, chunks, fit_quality_net, score_quality


def test_chunks_cover_the_text():
    for n in (0, 1, CHUNK - 1, CHUNK, CHUNK + 1, 1000, 1003):
        text = "".join(chr(97 + i % 26) for i in range(n))
        found = chunks(text)
        joined = bytes(found[0]) + b"".join(bytes(row[-STEP:]) for row in found[1:])
        assert joined.rstrip(b"\0").decode() == text


def test_long_texts_are_pooled_in_blocks():
    net = ByteNet()
    text = "abc def " * 50_000 + "#### at the very end"
    found = chunks(text)
    answers = sum(net.filters[i][found[:, i]] for i in range(CHUNK)) + net.offsets
    assert np.allclose(net.pool(found)[0], answers.max(axis=0), atol=1e-5)


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(docs.where(held_out), fit_quality_net(docs, docs.where(~held_out))).select("quality", "score").collect()
    right = [(r.score >= 0.5) == r.quality for r in scored]
    assert np.mean(right) > 0.93
    assert np.mean([r.score >= 0.5 for r in scored if r.quality]) > 0.97


def test_odd_rows(odd_docs, no_docs):
    labelled = odd_docs.withColumn("quality", F.when(F.col("doc_id") == 6, None).otherwise((F.col("doc_id") % 2).cast("int")))
    rows = score_quality(odd_docs, fit_quality_net(odd_docs, labelled, epochs=2)).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    nothing = fit_quality_net(no_docs, no_docs.withColumn("quality", F.lit(1)))
    assert nothing.score("text") == 0.5 and score_quality(no_docs, nothing).collect() == []
