"""Mixing sources towards target weights by temperature.

Sources differ in size by orders of magnitude, and a corpus taken as it is would be nearly all
one source. Raising each source's share of tokens to an exponent below one and normalising
flattens the mix. The exponent is found by bisection: the one that reaches a target entropy, or
the one at which no source has to repeat more often than allowed.

The weights are then realised by whole passes over a source, each pass in an order of its own, and
one last partial pass that stops at the token budget. The passes of every source are spread evenly
over the whole mix, so the weights hold in any part of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwarehouse.llm.sequence_packing import Encoder, default_ranks_file
from epiwarehouse.operators import materialize

SLICES = 1024


def _count_tokens(ranks_file: str):
    """Replaces the text, the last of three columns, by its number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_file)
        for batch in batches:
            tokens = [len(encoder.ids(text.as_py() or "")) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, type=pa.int64())],
                names=["source", "order", "tokens"],
            )

    return count


def _order(doc_id: Column, seed: int) -> Column:
    """A document's place in a pass, between 0 and 2**63."""
    return F.xxhash64(doc_id, F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))


def mixing_exponent(
    shares: DataFrame, max_repeats: float | None, target_entropy: float | None, steps: int = 24
) -> float:
    """Bisects the exponent between 0 (all sources alike) and 1 (shares as they are).

    With ``target_entropy`` (in nats): the largest exponent at which the mix has that entropy; every
    step is one sum over the sources. Otherwise: the smallest exponent, so the flattest mix, at
    which no source repeats more than ``max_repeats`` times as often as another; that only depends
    on the extreme shares.
    """
    if target_entropy is None:
        low, high = shares.agg(F.min("share"), F.max("share")).first()
        if not low or low == high:
            return 1.0
        spread = math.log(high / low)

        def meets(exponent: float) -> bool:
            return (1 - exponent) * spread <= math.log(max_repeats)

        low, high = 0.0, 1.0
        for _ in range(steps):
            middle = (low + high) / 2
            low, high = (low, middle) if meets(middle) else (middle, high)
        return high

    def entropy(exponent: float) -> float:
        raised = F.pow(F.col("share"), exponent)
        total, logs = shares.agg(F.sum(raised), F.sum(raised * F.log("share") * exponent)).first()
        return math.log(total) - logs / total if total else 0.0

    low, high = 0.0, 1.0
    if entropy(high) >= target_entropy:
        return high
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if entropy(middle) >= target_entropy else (low, middle)
    return low


def mixing_plan(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    target_entropy: float | None = None,
    budget: float | None = None,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    ranks_file: str | None = None,
) -> DataFrame:
    """One row per source: how often its documents appear in the mix.

    Columns: ``source``, ``tokens``, ``weight`` (its target share of the mix), ``passes`` (tokens
    wanted over tokens there), ``whole_passes`` and ``last_order``: documents up to that place of
    the last, partial pass are taken once more. Without a ``budget`` of tokens the mix is as small
    as it can be with every document in it. A missing source counts as a source. Sources without a
    single token keep their documents once. Tokens are those of the vocabulary that documents are
    packed with (``ranks_file``, see ``pack_documents``), so texts without blanks count in full.

    The last pass is cut by running sums in two steps, over slices of a source and within one
    slice, so a source with a third of all rows is never sorted in one task.
    """
    rows = materialize(
        docs.select(
            F.col(source_col).cast("string").alias("source"),
            _order(F.col(id_col), seed).alias("order"),
            F.col(text_col),
        ).mapInArrow(
            _count_tokens(ranks_file or default_ranks_file()),
            "source string, order bigint, tokens bigint",
        ),
        "mixing-tokens",
    )
    totals = materialize(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixing-sources")
    all_tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.where("tokens > 0").select((F.col("tokens") / F.lit(all_tokens or 1)).alias("share"))
    exponent = mixing_exponent(shares, max_repeats, target_entropy)
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(all_tokens or 1), exponent))
    scale, least = totals.agg(F.sum(raised), F.min(raised / F.col("tokens"))).first()
    budget = budget if budget is not None else (scale / least if scale else 0.0)
    weighted = totals.select(
        "source", "tokens", F.coalesce(raised / F.lit(scale or 1.0), F.lit(0.0)).alias("weight")
    )
    passes = F.when(F.col("tokens") > 0, F.col("weight") * F.lit(float(budget)) / F.col("tokens"))
    weighted = weighted.withColumn("passes", F.round(F.coalesce(passes, F.lit(1.0)), 9))
    weighted = weighted.withColumn("whole_passes", F.floor("passes").cast("long")).withColumn(
        "rest", (F.col("passes") - F.col("whole_passes")) * F.col("tokens")
    )

    named = F.coalesce("source", F.lit("")), F.col("source").isNull()
    keyed = rows.withColumns({"_s": named[0], "_n": named[1], "slice": F.expr(f"order div {2**63 // SLICES}")})
    running = F.sum("tokens").over(
        Window.partitionBy("_s", "_n").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = keyed.groupBy("_s", "_n", "slice").agg(F.sum("tokens").alias("tokens"))
    slices = slices.withColumn("before", F.coalesce(running, F.lit(0)))
    wanted = weighted.select(named[0].alias("_s"), named[1].alias("_n"), "rest").where("rest > 0")
    edge = slices.join(wanted, ["_s", "_n"]).where("before < rest AND before + tokens >= rest")
    within = F.sum("tokens").over(
        Window.partitionBy("_s", "_n", "slice").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    )
    cut = (
        keyed.join(edge.select("_s", "_n", "slice", "before", "rest"), ["_s", "_n", "slice"])
        .withColumn("upto", F.col("before") + F.coalesce(within, F.lit(0)))
        .where("upto < rest")
        .groupBy("_s", "_n")
        .agg(F.max("order").alias("last_order"))
    )
    plan = weighted.withColumns({"_s": named[0], "_n": named[1]}).join(cut, ["_s", "_n"], "left")
    return materialize(
        plan.select(
            "source", "tokens", "weight", "passes", "whole_passes",
            F.coalesce("last_order", F.lit(-1)).alias("last_order"),
        ),
        "mixing-plan",
    )


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 7,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """The documents as often as ``plan`` wants them, with all their columns.

    Two columns are added: ``mix_pass``, the pass a copy belongs to, and ``mix_order``, its place in
    the whole mix; sorting by the latter gives the training order. Columns of these names in
    ``docs`` are replaced. A copy's place is its rank among all copies of its source, one pass after
    the other, over their number. Ranks are counted over slices of a pass and spread evenly within a
    slice, so no source is sorted in one task. Rows with the same id share their place.
    """
    own = plan.select(F.col("source").alias("planned"), "whole_passes", "last_order")
    width = 2**63 // SLICES
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("mix_pass", "mix_order")]
    # The documents' own columns travel as one, so none can clash with those computed here.
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").cast("string").alias("source"),
        F.struct(*kept).alias("document"),
    )

    def repeated(rows: DataFrame) -> DataFrame:
        joined = rows.join(own, F.col("source").eqNullSafe(F.col("planned")))
        copies = F.col("whole_passes") + (_order(F.col("id"), seed) <= F.col("last_order")).cast("long")
        passes = F.when(copies > 0, F.sequence(F.lit(1).cast("long"), copies))
        in_pass = F.xxhash64("id", "mix_pass", F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))
        return joined.select(*rows.columns, F.explode(passes).alias("mix_pass")).withColumns(
            {
                "slice": ((in_pass - in_pass % width) / F.lit(width)).cast("long"),
                "within": in_pass % width / F.lit(width),
            }
        )

    names = {"source": "at_source", "mix_pass": "at_pass", "slice": "at_slice"}
    slices = repeated(rows.select("id", "source")).groupBy(*names).agg(F.count(F.lit(1)).alias("rows"))
    source = Window.partitionBy("source")
    earlier = source.orderBy("mix_pass", "slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns(
        {
            "rows_before": F.coalesce(F.sum("rows").over(earlier), F.lit(0)),
            "all_rows": F.sum("rows").over(source),
        }
    )
    slices = materialize(slices.withColumnsRenamed(names), "mixing-places")
    rank = F.col("rows_before") + F.col("within") * F.col("rows")
    placed = repeated(rows).join(
        slices,
        F.col("source").eqNullSafe(F.col("at_source"))
        & (F.col("mix_pass") == F.col("at_pass"))
        & (F.col("slice") == F.col("at_slice")),
    )
    return placed.select(
        "document.*",
        "mix_pass",
        (rank / F.col("all_rows") * F.lit(float(1 << 62))).cast("long").alias("mix_order"),
    )
