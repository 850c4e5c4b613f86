"""Mixing of sources to target weights, cut to a budget of words for each source.

The mix has as many words as the input. Sources in code-point order, a missing source
last, get the weights of a repeating cycle and share the words by them. No source is
repeated more than ``max_epochs`` times: what a small source cannot take goes to the
others, by weight again.

Each document gets a hash key, which puts the documents of a source in a random but
repeatable order. A source is taken whole as often as its target holds it, and the rest of
the target is cut from that order: distributed prefix sums of the words find the key at
which the budget is reached. The document with that key gives only the words that still
fit. This key and number for each source are all that the documents need to decide how
often they are taken.

A null or empty text has no words; it goes along with its neighbours in the order. Rows that
are equal in id and text share a key and give equally many words. An empty table gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import free_name, stored, words
from shoplake.operators.numbering import running_total

#: What the plan says of a document: whole copies, words of one more and shortened copy, and its source's size and target.
PLAN = ("copies", "part_words", "source_size", "target")
_BEFORE_BREAK = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def source_targets(totals: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` and ``before`` (words of earlier sources) to one row per source with ``source_size``.

    Sources reach their limit in the order of limit / weight, so one pass in that order
    finds all that stay at their limit; the others share what is left.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * float(max_epochs)
    ranked = totals.select(
        "source",
        "source_size",
        F.coalesce(F.sum("source_size").over(earlier), F.lit(0)).alias("before"),
        F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)).alias("weight"),
        limit.alias("limit"),
    )
    everything = Window.partitionBy()
    sooner = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(sooner), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(sooner), F.lit(0.0))
    capped = ranked.withColumn("full", F.col("limit") * weight_left <= F.col("weight") * words_left)
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(
        everything
    )
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(
        F.least(F.col("limit"), rest * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))
    )
    return capped.select("source", "source_size", "before", target.alias("target"))


def _order_key(doc_id: str, text: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def source_cuts(
    docs: DataFrame, doc_id: str, text: str, source: str, weights: Sequence[float], max_epochs: int, seed: int
) -> DataFrame:
    """One row per source: size, target, whole epochs, and the last key of the cut with the words it gives (null: none)."""
    sized = stored(
        docs.select(
            F.col(source).alias("source"),
            _order_key(doc_id, text, seed).alias("key"),
            F.size(words(text)).cast("long").alias("size"),
        )
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, max_epochs), "mix-targets")
    targets = targets.withColumn(
        "epochs", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("int")
    ).withColumnRenamed("source", "of")
    summed = running_total(sized, [F.col("source").asc_nulls_last(), "key"], "size", "through")
    placed = summed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    left = budget - (F.col("through") - F.col("before") - F.col("size"))
    fits = F.round(F.least(left, F.col("size")) / F.col("rows")).cast("long")
    last = placed.where(left > 0).groupBy(F.col("source").alias("cut_of")).agg(F.max(F.struct("key", fits.alias("words"))).alias("last"))
    last = last.select("cut_of", F.col("last.key").alias("last_key"), F.col("last.words").alias("last_words"))
    cuts = targets.join(last, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "before")
    return stored(cuts, "mix-cuts")


def _planned(
    docs: DataFrame,
    names: Mapping[str, str],
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with the columns of :data:`PLAN` under the given names."""
    cuts = source_cuts(docs, doc_id, text, source, weights, max_epochs, seed)
    own = {c: free_name(f"cut_{c}", docs) for c in ("of", "last_key", "last_words", "epochs")}
    cuts = cuts.withColumnsRenamed(own | {c: names[c] for c in ("source_size", "target")})
    joined = docs.join(cuts, F.col(source).eqNullSafe(F.col(own["of"])), "left")
    key, last = _order_key(doc_id, text, seed), F.col(own["last_key"])
    copies = F.col(own["epochs"]) + F.coalesce(key < last, F.lit(False)).cast("int")
    part = F.when(key == last, F.col(own["last_words"])).otherwise(0)
    return joined.withColumns({names["copies"]: copies, names["part_words"]: F.coalesce(part, F.lit(0))}).drop(*own.values())


def plan_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the columns of :data:`PLAN`, which replace columns of the same names.

    ``copies`` is how often the mix takes the whole document, ``part_words`` how many words it
    takes from its beginning once more. ``options`` are ``doc_id``, ``text`` and ``source``
    (column names), ``weights``, ``max_epochs`` and ``seed``.
    """
    return _planned(docs.drop(*PLAN), {name: name for name in PLAN}, **options)


def _first_words(text: str, count: str) -> Column:
    """The beginning of a text up to its word number ``count``, with all that stands between the words."""
    return F.array_join(F.slice(F.split(F.col(text), _BEFORE_BREAK), F.lit(1), F.col(count).cast("int")), "")


def mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``: each document as often as :func:`plan_mix` says.

    A source's last document may come shortened to the words that its budget still holds.
    """
    names = {name: free_name(f"mix_{name}", docs) for name in PLAN}
    planned = _planned(docs, names, text=text, **options)
    copies, part, whole = F.col(names["copies"]), names["part_words"], free_name("mix_whole", docs)
    shortened = F.when(F.col(part) > 0, F.array(F.lit(False))).otherwise(F.array().cast("array<boolean>"))
    each = planned.withColumn(whole, F.explode(F.concat(F.array_repeat(F.lit(True), copies), shortened)))
    taken = F.when(F.col(whole), F.col(text)).otherwise(_first_words(text, part)).alias(text)
    return each.select(*[taken if c == text else F.col(f"`{c}`") for c in docs.columns])
