"""The corpus operators as queries over a folder of tables.

Each function takes a session and a folder with ``documents.parquet``, ``pages.parquet`` and
``labels.parquet`` and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import filter_audit, fingerprints, language_id, line_dedup, mixing, packing, quality_net, quality_rules
from shoplake.llm import sharding, simhash, url_filters

SHARDS = 8
#: Which sites the page crawl may use: .com sites but for English pages of example.com outside www, no es and fr on .net.
URL_RULES = (
    url_filters.Rule("allow", "com", "/"),
    url_filters.Rule("block", "example.com", "/en/"),
    url_filters.Rule("allow", "www.example.com", "/en/"),
    url_filters.Rule("block", "net", "/es/"),
    url_filters.Rule("block", "net", "/fr/"),
)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def _bucket(doc_id: str, buckets: int):
    """The remainder of the id's CRC-32, which divides documents into those to learn from and those held out."""
    return F.crc32(F.col(doc_id).cast("string")) % buckets


def tokenizer_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_dedup_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that their source repeats on more than a twentieth of its pages."""
    return line_dedup.drop_boilerplate(_read(spark, root, "documents"), dropped="lines_dropped")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in eight shards of equal row counts, with equal texts together where a shard can hold them."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("same_text"),
    )
    docs = sharding.stored(docs, "shard-documents")
    links = docs.select(F.col("doc_id").alias("id"), F.col("same_text").alias("link"))
    sharded = sharding.shard_documents(docs, links, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def host_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, with its source's failure rate."""
    judged = quality_rules.judge(_read(spark, root, "documents").select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "style_failed", "host_failure_rate",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into the mix of sources by weights 1, 2, 3, 1, 2, 3, ..."""
    planned = mixing.plan_mix(_read(spark, root, "documents").select("doc_id", "source", "text"))
    sized = planned.withColumn("size", F.size(mixing.words("text")).cast("long"))
    taken = F.col("size") * F.col("copies") + F.col("part_words")
    return sized.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def weighted_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of half-edited copies, with their likeness to each other and the next."""
    found = fingerprints.compare_with_edits(_read(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.col("edited").alias("edited_sha256"),
        fingerprints.as_text(F.col("samples")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_samples")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        fingerprints.likeness(F.col("samples"), F.col("next_samples")).alias("near_next"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.pack(_read(spark, root, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = _read(spark, root, "documents")
    model = language_id.fit_language_model(docs.where(_bucket("doc_id", 4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the URL rules allow."""
    pages = _read(spark, root, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id in its group of near duplicates."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The estimated quality of every document; a third of them is held out from learning."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    labels = _read(spark, root, "labels").where(_bucket("doc_id", 3) != 1)
    scored = quality_net.score_quality(docs, quality_net.fit_quality_net(docs, labels))
    return scored.select(
        "doc_id", (_bucket("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def filter_steps_by_language(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from each language, at every step of every order."""
    labels = _read(spark, root, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = filter_audit.judge_filters(_read(spark, root, "documents").select("doc_id", "lang", "text"))
    labelled = judged.join(labels, F.col("doc_id") == F.col("labelled"), "left")
    return filter_audit.audit_filters(labelled, "lang", lost=["good", "toxic"])
