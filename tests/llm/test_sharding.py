"""Shard sizes, places and how many equal texts stay together."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplake.llm.sharding import shard_documents


def check_places(rows, shards):
    counts = Counter(r.shard for r in rows)
    assert max(counts[s] for s in range(shards)) - min(counts[s] for s in range(shards)) <= 1
    for s in range(shards):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(counts[s]))


def test_small_groups_stay_together(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 150, F.col("id") % 30).alias("text"))
    links = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("link"))
    rows = shard_documents(docs, links, 4).collect()
    check_places(rows, 4)
    held = defaultdict(set)
    for r in rows:
        if r.text is not None:
            held[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in held.values()) <= 3


def test_a_group_larger_than_a_shard_fills_few(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") < 200).alias("text"))
    links = docs.where("text").select(F.col("doc_id").alias("id"), F.lit("hot").alias("link"))
    rows = shard_documents(docs, links, 6).collect()
    check_places(rows, 6)
    in_group = Counter(r.shard for r in rows if r.text)
    assert sum(n for _, n in in_group.most_common(3)) >= 180


def test_chains_of_links(spark):
    """Documents that cite the next one in a chain of ten mostly end up together."""
    docs = spark.range(200).withColumnRenamed("id", "doc_id")
    pairs = spark.range(200).where("id % 10 != 9").select(F.explode(F.array("id", F.col("id") + 1)).alias("x"), F.col("id").alias("link"))
    shard = {r.doc_id: r.shard for r in shard_documents(docs, pairs.select(F.col("x").alias("id"), "link"), 2).collect()}
    cut = sum(shard[i] != shard[i + 1] for i in range(200) if i % 10 != 9)
    assert cut < 60  # a random split cuts about 90 of the 180 links


def test_odd_rows(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        links = docs.select(F.col("doc_id").alias("id"), F.md5("text").alias("link"))
        rows = shard_documents(docs, links, 3).collect()
        assert len(rows) == docs.count()
        check_places(rows, 3)
