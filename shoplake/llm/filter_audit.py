"""How filters of a corpus overlap: what each one removes, alone, in any order and on average.

Filters are applied one after another, and a document goes with the first filter that it
fails. What a filter removes therefore depends on those before it. This audit gives every
step of every order, and each filter's fair share of all removals, the Shapley value.

The removal game gives each coalition of filters the number of documents that fail any of
them. Its potential follows by recursion over the coalitions: the potential of a coalition is
its own worth plus the potentials without each member in turn, divided by its members. A
filter's Shapley value is the potential of all filters less the potential of all others. What
a step removes is the worth of the filters up to it less the worth of those before it. All of
this needs one count per part and set of failed filters, so the documents are read once.

* A null text is an empty one. A null part is the part with the empty name.
* A text is a copy if a row with a smaller id has the same text, whatever else befalls that
  row. Rows that are equal in id are not copies of each other; a row without an id is never one.
* An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import free_name, stored, words

#: The filters: too short, too few different words, shouting, markup or prices, copy of an earlier document.
FILTERS = "ABCDE"


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails the four filters that look at it alone."""
    every, whole = words(text), F.coalesce(text, F.lit(""))
    capitals = F.char_length(whole) - F.char_length(F.regexp_replace(whole, "[A-Z]+", ""))
    return {
        "A": F.size(every) < 200,
        "B": 100 * F.size(F.array_distinct(every)) < 50 * F.size(every),
        "C": 100 * capitals > 3 * F.char_length(whole),
        "D": whole.rlike("[#$%&*|]"),
    }


def judge_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", failed: str = "failed") -> DataFrame:
    """``docs`` without its text, with the set of failed ``FILTERS`` as a bit mask, the first filter in the lowest bit."""
    same, first, first_same = (free_name(name, docs) for name in ("same_text", "first_id", "first_text"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, failed)]
    alone = text_failures(F.col(text))
    mask = sum((F.when(alone[name], 1 << FILTERS.index(name)).otherwise(0) for name in alone), F.lit(0))
    judged = docs.select(*rest, mask.alias(failed), F.md5(F.coalesce(text, F.lit(""))).alias(same))
    judged = stored(judged, "filter-failures")
    # The first rows are found by text but joined by id, so that a text with many copies does not meet in one task.
    firsts = judged.groupBy(F.col(same).alias(first_same)).agg(F.min(doc_id).alias(first))
    joined = judged.join(firsts, (F.col(doc_id) == F.col(first)) & (F.col(same) == F.col(first_same)), "left")
    is_copy = F.col(doc_id).isNotNull() & F.col(first).isNull()
    copied = F.when(is_copy, 1 << FILTERS.index("E")).otherwise(0)
    return joined.withColumn(failed, F.col(failed) + copied).drop(same, first, first_same)


def _worths(counts: Column, measure: str, coalitions: Column) -> Column:
    """What each coalition removes, from one count per set of failed filters."""
    return F.transform(
        coalitions,
        lambda coalition: F.aggregate(
            F.filter(counts, lambda c: c["failed"].bitwiseAND(coalition) != 0),
            F.lit(0).cast("long"),
            lambda total, c: total + c[measure],
        ),
    )


def _potentials(worths: Column, filters: int) -> Column:
    """The potential of every coalition times the number of orders, which makes all of them whole numbers."""

    def extend(known: Column, coalition: Column) -> Column:
        without = [
            F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition - (1 << i))).otherwise(0)
            for i in range(filters)
        ]
        total = sum(without, F.get(worths, coalition) * factorial(filters))
        return F.concat(known, F.array((total / F.bit_count(coalition)).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), extend)


def audit_filters(
    judged: DataFrame, part: str, failed: str = "failed", filters: str = FILTERS, lost: Sequence[str] = ()
) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``judged`` has the bit mask ``failed``; ``lost`` names boolean columns whose removed
    documents are counted as well, in a column ``<name>_lost`` each. ``kept`` counts the
    documents left after the step, ``removed`` those that go with it, ``redundant`` those that
    fail its filter but went earlier, and ``unique_fails`` those that fail no other filter.
    ``shapley`` is the filter's share of removals, summed over all orders.
    """
    measures = ["documents", *lost]
    groups = judged.groupBy(F.coalesce(part, F.lit("")).alias("part"), F.col(failed).alias("failed")).agg(
        F.count(F.lit(1)).alias("documents"), *[F.count_if(F.col(name)).alias(name) for name in lost]
    )
    parts = stored(
        groups.groupBy("part").agg(
            F.sum("documents").alias("documents"), F.collect_list(F.struct("failed", *measures)).alias("counts")
        ),
        "filter-counts",
    )
    everyone = (1 << len(filters)) - 1
    coalitions = F.sequence(F.lit(0), F.lit(everyone))
    games = stored(
        parts.select("part", "documents", *[_worths(F.col("counts"), m, coalitions).alias(f"{m}_gone") for m in measures])
        .withColumn("potential", _potentials(F.col("documents_gone"), len(filters))),
        "filter-games",
    )

    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = games.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    )

    def bit(position: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1), F.instr(F.lit(filters), F.substring(F.col("filter_order"), position, F.lit(1))) - 1
        )

    def members(count: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.lit(len(filters))), lambda place: place <= count)
        return F.aggregate(places, F.lit(0), lambda mask, place: mask + bit(place))

    steps = steps.select(
        "*", bit(F.col("step")).alias("own"), members(F.col("step")).alias("after"), members(F.col("step") - 1).alias("before")
    )

    def gone(measure: str, coalition: Column) -> Column:
        return F.get(F.col(f"{measure}_gone"), coalition)

    def removed(measure: str) -> Column:
        return gone(measure, F.col("after")) - gone(measure, F.col("before"))

    others = everyone - F.col("own")
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - gone("documents", F.col("after"))).alias("kept"),
        removed("documents").alias("removed"),
        (gone("documents", F.col("own")) - removed("documents")).alias("redundant"),
        (gone("documents", F.lit(everyone)) - gone("documents", others)).alias("unique_fails"),
        *[removed(name).alias(f"{name}_lost") for name in lost],
        (F.get("potential", F.lit(everyone)) - F.get("potential", others)).alias("shapley"),
    )
