"""Balanced sharding of linked documents by label propagation.

Documents that share a link (here: an equal text, a domain, a citation, ...) are
neighbours. Every document starts in a shard drawn from its id. In each round it looks at
how many of its neighbours each shard holds and asks to move to the fullest one that has
not turned nearly everyone down. Quotas grant as many of these wishes as there are free places
and documents that want to leave, so that no shard outgrows its share. Rounds end when nobody wants to move. A document with several links moves in every
other round on average, because neighbours that all move at once would only change places.

Neighbours are counted for each link and shard before they meet the documents, so a link
that joins a third of all documents costs no more than one row for each of them. The last
step numbers the rows inside the shards and hands what lies beyond a shard's share to
shards with free places, unlinked documents first: row counts differ by one at most.

A null id takes part as unlinked. Rows that repeat an id are one document for the links and
are placed as separate rows. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import free_name, join_spread, stored
from shoplake.operators.numbering import number_rows


def _start(doc_id: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(shards)).cast("int")


def _draw(seed: int, *columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) / float(1 << 30)


def _wishes(links: DataFrame, state: DataFrame, shards: int, full: set[int]) -> DataFrame:
    """``(id, shard, wish, near, lead, links)``: the shard each document asks for and its neighbours there."""
    placed = stored(links.join(state, "id"), "shard-placed")
    votes = placed.groupBy("link").agg(
        F.count(F.lit(1)).alias("held"), *[F.count_if(F.col("shard") == s).alias(f"in_{s}") for s in range(shards)]
    )
    near = join_spread(placed, stored(votes, "shard-votes"), "link", "held").groupBy("id", "shard").agg(
        F.min(F.xxhash64("link")).alias("lead"),
        F.count(F.lit(1)).alias("links"),
        *[F.sum(f"in_{s}").alias(f"in_{s}") for s in range(shards)],
    )

    def choice(s: int) -> Column:
        """A document with one link counts itself and breaks ties as all members do, so that they all meet in one shard."""
        here, several = F.col("shard") == s, F.col("links") > 1
        neighbours = F.col(f"in_{s}") - F.when(here & several, F.col("links")).otherwise(0)
        tie = F.when(several, here.cast("long")).otherwise(F.pmod(F.col("lead"), F.lit(shards)).bitwiseXOR(F.lit(s)))
        return F.when(F.lit(s not in full) | here, F.struct(neighbours.alias("near"), tie, F.lit(s).alias("shard")))

    choices = [choice(s) for s in range(shards)]
    best = near.withColumn("best", F.array_max(F.array(*choices)))
    return best.select("id", "shard", F.col("best.shard").alias("wish"), F.col("best.near").alias("near"), "lead", "links")


def propagate(links: DataFrame, shards: int, quota: int, rounds: int = 20) -> DataFrame:
    """``(id, shard)`` of the documents in ``links`` (``id``, ``link``), at most about ``quota`` in a shard."""
    state = stored(links.select("id").distinct().withColumn("shard", _start(F.col("id"), shards)), "shard-state")
    full: set[int] = set()
    for turn in range(rounds):
        wishes = stored(_wishes(links, state, shards, full), "shard-wishes")
        held, asked, leaving = ([0] * shards for _ in range(3))
        for shard, wish, count in wishes.groupBy("shard", "wish").count().collect():  # a row for each pair of shards
            held[shard] += count
            if wish != shard:
                asked[wish] += count
                leaving[shard] += count
        if not any(asked):
            break
        places = [max(quota - held[s], 0) + leaving[s] for s in range(shards)]
        share = [min(1.0, places[s] / max(asked[s], 1)) for s in range(shards)]
        full = {s for s in range(shards) if share[s] < 0.1}
        granted = F.get(F.array(*[F.lit(x) for x in share]), F.col("wish"))
        # Small groups move as a whole; one that would fill a good part of a shard moves document by document.
        drawn = F.when(8 * F.col("near") > quota, _draw(turn, F.col("id"))).otherwise(_draw(turn, F.col("lead")))
        ready = (F.col("links") == 1) | (_draw(rounds + turn, F.col("id")) < 0.5)
        shard = F.when(ready & (drawn < granted), F.col("wish")).otherwise(F.col("shard"))
        state = stored(wishes.select("id", shard.alias("shard")), "shard-state")
    return state


def _lookup(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)


def _fill(rows: DataFrame, shard: str, order: list[str], shards: int) -> DataFrame:
    """Number the rows of each shard from 0 as ``slot``; rows beyond a shard's share take free places elsewhere."""
    at = free_name("position", rows)
    numbered = number_rows(rows, [shard, *order], at, start=0)
    held = {row[0]: row[1] for row in rows.groupBy(shard).count().collect()}  # one row for each shard
    held = [held.get(s, 0) for s in range(shards)]
    total = sum(held)
    share = [total // shards + (s < total % shards) for s in range(shards)]
    before = [sum(held[:s]) for s in range(shards)]
    over_before = [sum(max(h - c, 0) for h, c in zip(held[:s], share[:s])) for s in range(shards)]
    free = [max(c - h, 0) for h, c in zip(held, share)]
    free_before = [sum(free[:s]) for s in range(shards)]

    inside = F.col(at) - _lookup(before, F.col(shard))
    spare = inside - _lookup(share, F.col(shard)) + _lookup(over_before, F.col(shard))
    target = F.lit(0)
    for s in range(shards):
        if free[s]:
            target = F.when(spare >= free_before[s], F.lit(s)).otherwise(target)
    stays = inside < _lookup(share, F.col(shard))
    slot = F.when(stays, inside).otherwise(_lookup(held, target) + spare - _lookup(free_before, target))
    return numbered.withColumns({"slot": slot, shard: F.when(stays, F.col(shard)).otherwise(target)}).drop(at)


def shard_documents(docs: DataFrame, links: DataFrame, shards: int, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``links`` has a row ``(id, link)`` for each link of a document; documents with an equal
    link are neighbours. The two new columns replace columns of the same names.
    """
    docs = docs.drop("shard", "slot")
    links = stored(links.where("id IS NOT NULL AND link IS NOT NULL").distinct(), "shard-all-links")
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    links = stored(join_spread(links, stored(shared, "shard-shared-links"), "link", "held"), "shard-links")
    quota = -(-docs.count() // shards)
    lead = links.groupBy("id").agg(F.min(F.xxhash64("link")).alias("lead"))
    placed = propagate(links, shards, quota).join(lead, "id")
    key, lead_name = free_name("placed_id", docs), free_name("lead", docs)
    placed = placed.withColumnsRenamed({"id": key, "lead": lead_name})
    joined = docs.join(placed, F.col(doc_id) == F.col(key), "left").drop(key)
    joined = joined.withColumn("shard", F.coalesce("shard", _start(F.col(doc_id), shards)))
    alone = free_name("alone", joined)
    rows = stored(joined.withColumn(alone, F.col(lead_name).isNull()), "shard-rows")
    return _fill(rows, "shard", [alone, lead_name, doc_id], shards).drop(alone, lead_name)
