"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur. For each of the fingerprint's
places, every term draws from distributions that depend on the term and the place only:
r and c from a gamma distribution with shape 2, b evenly from 0 to 1. With

    t = floor(ln(weight) / r + b)    and    ln a = ln c - r (t - b + 1)

the term with the smallest a is the sample, together with its t. Two texts then agree at a
place with a probability equal to their generalised Jaccard similarity, the sum of the smaller
weights over the sum of the larger ones.

The quantiles of the gamma distribution are tabulated, so that one hash gives all three draws.
A sample is one long number, with ln a in the high bits and the identity of (term, t) in the
low ones: the smallest number is the sample.

A null text counts as empty. A text without words has the sample -1 at every place, so two such
texts are alike. Texts with the same words have the same fingerprint.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import words

PLACES = 64
_STEPS = 1024
_IDENTITY = (1 << 32) - 1


def gamma_quantiles(steps: int = _STEPS) -> list[float]:
    """Quantiles of the gamma distribution with shape 2 at the middle of ``steps`` equal parts."""
    found = []
    for i in range(steps):
        low, high, share = 0.0, 50.0, (i + 0.5) / steps
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if 1 - (1 + middle) * math.exp(-middle) < share else (low, middle)
        found.append((low + high) / 2)
    return found


def _table(values: list[float], term: Column) -> Column:
    """The values as an array. It depends on the row, else the optimizer would repeat it in every place's expression."""
    return F.when(term.isNotNull(), F.split(F.lit(" ".join(map(repr, values))), " ").cast("array<double>"))


def weighted_terms(text: Column) -> Column:
    """An array of ``(term, weight)``: the hash of each distinct word and the log of its count."""
    hashes = F.array(F.sort_array(F.transform(words(text), lambda w: F.xxhash64(w))))

    def runs(ordered: Column) -> Column:
        starts = F.filter(
            F.transform(ordered, lambda h, i: F.when(h == F.get(ordered, i - 1), None).otherwise(i)),
            lambda i: i.isNotNull(),
        )
        return F.transform(F.array(starts), lambda at: F.transform(
            at,
            lambda start, k: F.struct(
                F.get(ordered, start).alias("term"),
                F.ln((F.coalesce(F.get(at, k + 1), F.size(ordered)) - start).cast("double")).alias("weight"),
            ),
        ))

    return F.flatten(F.flatten(F.transform(hashes, runs)))


def _sample(term: Column, weight: Column, place: int, spread: Column, log_scale: Column) -> Column:
    """One term's entry for a place; the smallest entry of a text is its sample."""
    draw = F.xxhash64(term, F.lit(place))
    r = F.get(spread, draw.bitwiseAND(_STEPS - 1).cast("int"))
    log_c = F.get(log_scale, F.shiftright(draw, 10).bitwiseAND(_STEPS - 1).cast("int"))
    b = F.shiftrightunsigned(draw, 32) / float(1 << 32)
    t = F.floor(weight / r + b)
    height = F.floor((log_c - r * (t - b + 1) + 64) * float(1 << 24))
    identity = (draw.bitwiseXOR(t * 2654435761)).bitwiseAND(_IDENTITY)
    return F.shiftleft(height, 32).bitwiseOR(identity)


def sample_texts(rows: DataFrame, keys: list[str], terms: str, places: int = PLACES) -> DataFrame:
    """``keys`` and ``samples``, an array of the identities sampled for each distinct value of ``keys``.

    ``terms`` names a column as :func:`weighted_terms` returns it.
    """
    quantiles, term = gamma_quantiles(), F.col("term")
    each = rows.select(*keys, F.inline_outer(terms)).select(
        "*", _table(quantiles, term).alias("spread"), _table([math.log(q) for q in quantiles], term).alias("log_scale")
    )
    lowest = [F.min(_sample(term, F.col("weight"), i, F.col("spread"), F.col("log_scale"))).alias(f"s{i}") for i in range(places)]
    found = each.groupBy(*keys).agg(*lowest)
    samples = F.array(*[F.coalesce(F.col(f"s{i}").bitwiseAND(_IDENTITY), F.lit(-1)) for i in range(places)])
    return found.select(*keys, samples.alias("samples"))


def likeness(one: Column, other: Column) -> Column:
    """The share of places at which two fingerprints agree."""
    same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal)
    return F.size(same) / F.size(one)


def as_text(samples: Column) -> Column:
    """A fingerprint as 8 hexadecimal digits for each place."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s.bitwiseAND(_IDENTITY)), 8, "0")), "")


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, samples)`` for every document; rows that repeat an id and a text give one row."""
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), weighted_terms(F.col(text)).alias("terms")
    )
    return sample_texts(rows, ["doc_id", "text_key"], "terms").drop("text_key")


def _stretch_of(ids: list[int], doc_id: Column) -> Column:
    """The number of the stretch that an id lies in, by binary search in the stretches' first ids."""
    size = 1 << len(ids).bit_length()
    first = F.split(F.lit(" ".join(map(str, ids + [2**63 - 1] * (size - len(ids))))), " ").cast("array<long>")
    steps = F.array(*[F.lit(size >> k) for k in range(1, size.bit_length())])
    found = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(first, at + step - 1) <= doc_id, at + step).otherwise(at)
    )
    return F.greatest(found - 1, F.lit(0))


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How a fingerprint reacts when half of a text changes, and how alike neighbours are.

    A document's edited text is its own with the last half replaced by the start of the next
    document's, in the order of the integer ids; the first document follows the last. Returns
    ``doc_id, n_chars, edited, samples, edited_samples, next_samples`` with the edited text's
    SHA-256 as ``edited``.

    The ids are divided into stretches of about equal size, and each stretch also gets the
    first document of the next one. So the texts are shuffled once, and everything after that
    happens inside the stretches. Rows without an id come first.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(parts)])
    firsts = docs.agg(F.min(doc_id), F.percentile_approx(doc_id, shares, F.lit(20 * parts))).first()
    ids = sorted({firsts[0], *(firsts[1] or [])}) if firsts[0] is not None else [0]

    own = _stretch_of(ids, F.coalesce(F.col(doc_id), F.lit(ids[0])))
    placed = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), own.alias("own")
    )
    is_first = F.array_contains(F.split(F.lit(" ".join(map(str, ids))), " ").cast("array<long>"), F.col("doc_id"))
    guest = F.struct(F.pmod(F.col("own") - 1, F.lit(len(ids))).alias("stretch"), F.lit(True).alias("guest"))
    home = F.struct(F.col("own").alias("stretch"), F.lit(False).alias("guest"))
    both = placed.select(
        "doc_id", "text", F.inline(F.when(F.coalesce(is_first, F.lit(False)), F.array(home, guest)).otherwise(F.array(home)))
    )
    order = Window.partitionBy("stretch").orderBy("guest", "doc_id", F.xxhash64("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = both.select(
        "stretch", "guest", "doc_id", "text", F.row_number().over(order).alias("at"), F.lead("text").over(order).alias("next")
    ).withColumn(
        "edited",
        F.concat(
            F.substring(F.col("text"), F.lit(1), F.char_length("text") - half),
            F.substring(F.coalesce("next", "text"), F.lit(1), half),
        ),
    )
    keys = ["stretch", "at", "guest", "doc_id", "n_chars", "edited", "is_edited"]
    versions = edited.select(
        "stretch", "at", "guest", "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("sha"),
        F.explode(F.array(F.struct(F.lit(False).alias("e"), "text"), F.struct(F.lit(True).alias("e"), F.col("edited").alias("text")))).alias("v"),
    ).select(
        "stretch", "at", "guest", "doc_id", "n_chars", F.col("sha").alias("edited"), F.col("v.e").alias("is_edited"),
        weighted_terms(F.col("v.text")).alias("terms"),
    )
    sampled = sample_texts(versions, keys, "terms")
    along = Window.partitionBy("stretch").orderBy("at", "is_edited")
    # The rows of a stretch alternate: a text, its edited text, the next text, ...
    beside = sampled.select(
        *keys, "samples", F.lead("samples", 1).over(along).alias("edited_samples"), F.lead("samples", 2).over(along).alias("next_samples")
    )
    return beside.where(~F.col("is_edited") & ~F.col("guest")).select(
        "doc_id", "n_chars", "edited", "samples", "edited_samples", F.coalesce("next_samples", "samples").alias("next_samples")
    )
