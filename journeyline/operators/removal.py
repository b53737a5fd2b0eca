"""Attribution by removal effect: the share of sales that would be lost without a source.

The visits of an address form paths of sources that end in a sale or in
nothing, and all paths together a Markov chain: how often each source, or
outcome, follows each source. Taking out a source sends everyone who arrives at
it away without a sale. Its effect follows from three properties of the whole
chain, so no chain has to be solved again for each source:

    effect = (arrivals from the start / arrivals from itself) * chance of a sale / chance of a sale from the start

where arrivals are expected visits to the source, the one it starts in included.

Logs hold few busy sources and possibly very many rare ones, such as mistyped
tags. The busiest are solved as one matrix of bounded size. Walks among the rest
are added up as sparse tables that Spark joins, doubling their length each time,
and enter the matrix as steps between busy sources.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeyline.sources.scratch import stored

#: Sources solved as one matrix.
BUSY = 500
#: Walks less likely than this add nothing to a double.
NEGLIGIBLE = 1e-20
# States of the chain; sources are marked by a leading '=', so they can't be taken for another state.
START, SALE, NO_SALE, NO_SOURCE = "start", "sale", "no sale", "no source"


def source_steps(visits: DataFrame) -> DataFrame:
    """How often each state follows another: from_state, to_state, steps.

    A path ends in a sale after each visit with an order, and in no sale after
    an address's last visit if that has none.
    """
    in_order = Window.partitionBy("ip").orderBy("visit_number")
    state = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(NO_SOURCE))
    rows = visits.select("ip", "visit_number", state.alias("state"), (F.col("orders") > 0).alias("sold")).select(
        "state",
        "sold",
        F.lag(F.when(~F.col("sold"), F.col("state"))).over(in_order).alias("before"),
        F.lead("state").over(in_order).isNull().alias("last"),
    )
    outcome = F.when(F.col("sold"), SALE).when(F.col("last"), NO_SALE)
    arrival = F.struct(F.coalesce("before", F.lit(START)).alias("from_state"), F.col("state").alias("to_state"))
    end = F.when(outcome.isNotNull(), F.struct(F.col("state").alias("from_state"), outcome.alias("to_state")))
    steps = rows.select(F.inline(F.array_compact(F.array(arrival, end))))
    return steps.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("steps"))


def _walked(first: DataFrame, then: DataFrame) -> DataFrame:
    """Chances of going on with ``then`` where ``first`` ends."""
    on = then.select(F.col("from_state").alias("to_state"), F.col("to_state").alias("_end"), F.col("chance").alias("_chance"))
    both = first.join(on, "to_state").groupBy("from_state", F.col("_end").alias("to_state"))
    return both.agg(F.sum(F.col("chance") * F.col("_chance")).alias("chance"))


def _added(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).groupBy("from_state", "to_state").agg(F.sum("chance").alias("chance"))


def _walks(steps: DataFrame, states: DataFrame) -> DataFrame:
    """Expected visits to each state from each, for walks of any length along ``steps``."""
    walks = states.select("from_state", F.col("from_state").alias("to_state"), F.lit(1.0).alias("chance"))
    while not steps.isEmpty():
        walks = stored(_added(walks, _walked(walks, steps)), "walks")
        steps = stored(_walked(steps, steps).where(F.col("chance") > NEGLIGIBLE), "steps")
    return walks


class _Chain:
    """The busy part of the chain, with what rare sources add to it; row 0 is the start."""

    def __init__(self, names: list[str], steps: pd.DataFrame):
        size, place = len(names), {name: nth for nth, name in enumerate([*names, SALE])}
        chances = np.zeros((size, size + 1))
        np.add.at(chances, (steps["from_state"].map(place), steps["to_state"].map(place)), steps["chance"])
        self.arrivals = np.linalg.inv(np.eye(size) - chances[:, :size])
        can_sell, before = chances[:, size] > 0, None
        while before is None or (can_sell != before).any():
            before, can_sell = can_sell, can_sell | (chances[:, :size] @ can_sell > 0)
        self.sale = np.where(can_sell, self.arrivals @ chances[:, size], 0.0)

    def effects(self) -> np.ndarray:
        return self.arrivals[0] / np.diag(self.arrivals) * self.sale / self.sale[0]


def _rare_effects(chain: _Chain, names: list[str], walks: DataFrame, into: DataFrame, out: DataFrame) -> DataFrame:
    """Effects of the rare sources, from the walks that lead from busy ones to them and back."""
    busy = walks.sparkSession.createDataFrame(list(enumerate([*names, SALE])), "at long, state string")

    def ends(rows: DataFrame, source: str, other: str) -> DataFrame:
        rows = rows.join(busy, F.col(other) == F.col("state")).groupBy(F.col(source).alias("rare"))
        return rows.agg(F.sort_array(F.collect_list(F.struct("at", "chance"))).alias(other))

    arrivals, sale = chain.arrivals, np.append(chain.sale, 1.0)

    def effect(itself: pd.Series, came: pd.Series, went: pd.Series) -> pd.Series:
        found = []
        for own, before, after in zip(itself, came, went):
            a, from_busy = (np.array([x[c] for x in before]) for c in ("at", "chance"))
            b, to_busy = (np.array([x[c] for x in (after if after is not None else [])]) for c in ("at", "chance"))
            b = b.astype(int)
            back = b < len(arrivals)
            returns = own + to_busy[back] @ arrivals[np.ix_(b[back], a)] @ from_busy
            found.append(arrivals[0, a] @ from_busy / returns * (to_busy @ sale[b]) / sale[0])
        return pd.Series(found, dtype=float)

    own = walks.where("from_state = to_state").select(F.col("from_state").alias("rare"), "chance")
    rows = own.join(ends(into, "to_state", "from_state"), "rare").join(ends(out, "from_state", "to_state"), "rare", "left")
    return rows.select(F.col("rare").alias("state"), F.pandas_udf(effect, "double")("chance", "from_state", "to_state").alias("removal_effect"))


def removal_effects(steps: DataFrame, busy: int = BUSY) -> DataFrame:
    """``source`` and ``removal_effect`` for every source of the chain; effects are NULL if nothing was ever sold."""
    spark = steps.sparkSession
    leaving = steps.groupBy("from_state").agg(F.sum("steps").alias("leaving"))
    chances = steps.join(leaving, "from_state").select("from_state", "to_state", (F.col("steps") / F.col("leaving")).alias("chance"), "leaving")
    chances = stored(chances, "chances")
    sources = chances.where(F.col("from_state") != START).select("from_state", "leaving").distinct()
    names = [START, *(r["from_state"] for r in sources.orderBy(F.desc("leaving"), "from_state").limit(busy).collect())]
    steps = chances.where(F.col("to_state") != NO_SALE).drop("leaving")
    known = F.broadcast(spark.createDataFrame([(name,) for name in names], "state string"))

    def split(rows: DataFrame, end: str) -> tuple[DataFrame, DataFrame]:
        on = F.col(end) == F.col("state")
        return rows.join(known, on, "left_semi"), rows.join(known, on, "left_anti")

    from_busy, from_rare = split(steps, "from_state")
    rare = split(sources, "from_state")[1]
    to_rare = lambda rows: split(rows, "to_state")[1].where(F.col("to_state") != SALE)
    to_busy = lambda rows: rows.join(to_rare(rows), ["from_state", "to_state"], "left_anti")
    some_rare = not rare.isEmpty()
    between = to_busy(from_busy)
    if some_rare:
        walks = _walks(to_rare(from_rare), rare)
        into = stored(_walked(to_rare(from_busy), walks), "into")
        out = stored(_walked(walks, to_busy(from_rare)), "out")
        between = _added(between, _walked(to_rare(from_busy), out))
    chain = _Chain(names, between.toPandas())
    if chain.sale[0] == 0:
        found = sources.select(F.col("from_state").alias("state"), F.lit(None).cast("double").alias("removal_effect"))
    else:
        effects = list(zip(names[1:], chain.effects()[1:].tolist()))
        found = spark.createDataFrame(effects, "state string, removal_effect double")
        if some_rare:
            found = found.union(_rare_effects(chain, names, walks, into, out))
    return found.select(F.when(F.col("state") != NO_SOURCE, F.expr("substring(state, 2)")).alias("source"), "removal_effect")


def removal_effect_attribution(visits: DataFrame, busy: int = BUSY) -> DataFrame:
    """Every source's removal effect and its part of all revenue, in proportion to the effects.

    NULL is a source of its own. Both values are unrounded, and NULL without orders.
    """
    visits = stored(visits.select("ip", "visit_number", "source", "orders", "revenue"), "visits")
    effects = stored(removal_effects(source_steps(visits), busy), "effects")
    revenue = F.coalesce(visits.agg(F.sum("revenue").cast("double")).scalar(), F.lit(0.0))
    share = F.col("removal_effect") / effects.agg(F.sum("removal_effect")).scalar()
    return effects.select("source", "removal_effect", (revenue * share).alias("attributed_revenue"))
