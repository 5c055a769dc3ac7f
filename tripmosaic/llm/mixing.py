"""Mix sources to target weights that change over the course of training.

Each source's share is a piecewise linear function of training progress, from 0 to 1. Its integral is
the source's demand for words. A source serves its documents in a fixed random order, epoch after epoch,
and each copy is placed at the progress where the demand reaches the copy's middle. Sorting all copies by
that position gives a stream whose mix follows the schedule at every point. Only built-in functions run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.expressions import double, first_match
from tripmosaic.llm.corpus import pack_row
from tripmosaic.operators.joins import broadcast_if_small
from tripmosaic.sources.scratch import materialise
from tripmosaic.sources.settings import shuffle_partitions

# A null source is a source like any other, so joins use a key that is never null.
SOURCE_KEY_EXPR = "coalesce(concat('=', source), '') AS source_key"
SLICES_PER_PARTITION = 4
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Schedule:
    """``table`` has one row per ``source`` with its ``weights``, one for each of the ``knots``.

    Knots rise from 0 to 1. The weights at a knot become shares of their sum, and shares are
    interpolated between knots. A source that is not listed weighs nothing.
    """

    table: DataFrame
    knots: Sequence[float] = (0.0, 1.0)

    def __post_init__(self):
        if (self.knots[0], self.knots[-1]) != (0, 1) or any(
            a >= b for a, b in pairwise(self.knots)
        ):
            raise ValueError("The knots of a schedule must rise from 0 to 1")

    @classmethod
    def sharpening(
        cls, docs: DataFrame, cycle: Sequence[float], tilt: float = 0.5
    ) -> "Schedule":
        """Sources in code-point order, null last, take the weights of ``cycle`` in turn.

        Training starts nearer to an even mix and ends as much beyond the weights, so that they hold on
        average. ``tilt`` is 0 for a constant mix and 1 for the most that keeps all weights at 0 or above.
        """
        turn = f"pmod(row_number() OVER (ORDER BY source NULLS LAST) - 1, {len(cycle)})"
        weight = f"array({', '.join(map(double, cycle))})[{turn}] AS weight"
        weighted = docs.select("source").distinct().selectExpr("source", weight)
        pulled = weighted.selectExpr("*", "avg(weight) OVER () - weight AS pull")
        reach = "least(1, min(if(pull > 0, weight / pull, NULL)) OVER ())"
        shifted = pulled.selectExpr("*", f"{double(tilt)} * {reach} * pull AS shift")
        return cls(
            shifted.selectExpr(
                "source", "array(weight + shift, weight - shift) AS weights"
            )
        )


def plan_mix(
    docs: DataFrame,
    schedule: Schedule,
    size: str = "size",
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Every row of ``docs``, as the struct ``row``, with the training ``positions`` of its copies.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is an SQL expression for a document's words or
    tokens. The sources share ``budget_share`` of all sizes. None is asked for more than ``max_epochs``
    times its own size, and what it cannot give is shared among the others by weight. Copies are whole,
    so a source misses its ``target`` by half a document at most.

    Also returns ``size``, ``source_size`` and ``target``. A null size counts as 0, and such a document
    gets no position. Repeated rows are separate documents. No result depends on the partitioning.
    """
    # A source's order is cut into slices of its hash range, so that no task adds up a whole source.
    slice_bits = (
        SLICES_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    ).bit_length()
    sized = pack_row(
        docs,
        "doc_id",
        SOURCE_KEY_EXPR,
        f"coalesce(bigint({size}), 0) AS size",
        f"xxhash64({seed}, doc_id) AS draw",
    ).selectExpr("*", f"shiftright(draw, {64 - slice_bits}) AS slice")
    slices = materialise(
        sized.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    )
    sources = slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size"))
    targets = _with_targets(
        _with_share_integrals(sources, schedule), budget_share, max_epochs
    )
    slice_start = f"coalesce(sum(slice_size) OVER (PARTITION BY source_key ORDER BY slice {PRECEDING_ROWS_FRAME}), 0)"
    starts = slices.selectExpr("source_key", "slice", f"{slice_start} AS slice_start")
    per_slice = broadcast_if_small(
        materialise(starts.join(targets, "source_key")), slices.count()
    )

    in_slice = f"sum(size) OVER (PARTITION BY source_key, slice ORDER BY draw, doc_id, size {PRECEDING_ROWS_FRAME})"
    served = sized.join(per_slice, ["source_key", "slice"]).selectExpr(
        "*", f"slice_start + coalesce({in_slice}, 0) + size / 2 AS middle"
    )
    middles = f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + middle)"
    demands = f"transform(filter({middles}, at -> size > 0 AND at < target), at -> at / target * weight)"
    positions = f"transform({demands}, demand -> {_inverse_integral_expr('demand', schedule.knots)}) AS positions"
    return served.selectExpr("row", "size", "source_size", "target", positions)


def to_training_order(plan: DataFrame) -> DataFrame:
    """One row per copy, range-sorted by ``position``: the documents' columns, ``epoch`` and ``position``.

    These two replace columns of the same names.
    """
    copies = plan.selectExpr("row", "posexplode(positions) AS (epoch, position)")
    placed = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("position", F.col("position"))
    )
    return (
        copies.orderBy("position", "row.doc_id")
        .select(placed.alias("row"))
        .select("row.*")
    )


def _with_share_integrals(sources: DataFrame, schedule: Schedule) -> DataFrame:
    """Add each source's ``shares`` and their ``integrals`` up to each knot; ``weight`` is the last."""
    knots = range(len(schedule.knots))
    weights = [f"greatest(nanvl(double(get(weights, {knot})), 0), 0)" for knot in knots]
    shares = ", ".join(
        f"coalesce(try_divide({weight}, sum({weight}) OVER ()), 0)"
        for weight in weights
    )
    areas = [
        f"(shares[{knot}] + shares[{knot + 1}]) * {double((end - start) / 2)}"
        for knot, (start, end) in enumerate(pairwise(schedule.knots))
    ]
    integrals = ", ".join(" + ".join(["0D", *areas[:knot]]) for knot in knots)
    return (
        sources.join(
            schedule.table.selectExpr(SOURCE_KEY_EXPR, "weights"), "source_key", "left"
        )
        .selectExpr("source_key", "source_size", f"array({shares}) AS shares")
        .selectExpr("*", f"array({integrals}) AS integrals")
        .selectExpr("*", "element_at(integrals, -1) AS weight")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling, on one row per source.

    Sources run dry in the order of capacity over weight. Supposing that those before a source are dry
    gives a level of words per weight; no supposition gives more than the true level, and one gives it.
    """
    order = "ORDER BY try_divide(capacity, weight) {0}, source_key {0}"
    dry = f"coalesce(sum(capacity) OVER ({order.format('ASC')} {PRECEDING_ROWS_FRAME}), 0)"
    flowing = f"sum(weight) OVER ({order.format('DESC')})"
    budget = f"{double(budget_share)} * sum(source_size) OVER ()"
    return (
        sources.selectExpr(
            "*", f"if(weight > 0, {max_epochs} * source_size, 0) AS capacity"
        )
        .selectExpr("*", f"try_divide({budget} - {dry}, {flowing}) AS level")
        .selectExpr(
            *sources.columns, "least(capacity, weight * max(level) OVER ()) AS target"
        )
    )


def _inverse_integral_expr(demand: str, knots: Sequence[float]) -> str:
    """Invert the integral of ``shares``: a quadratic between knots, in a form that bears a flat share."""
    roots = []
    for knot, (start, end) in enumerate(pairwise(knots)):
        share = f"shares[{knot}]"
        rest = f"({demand} - integrals[{knot}])"
        slope = f"(shares[{knot + 1}] - {share}) / {double(end - start)}"
        root = f"sqrt(greatest({share} * {share} + 2 * {slope} * {rest}, 0))"
        step = f"try_divide(2 * {rest}, {share} + {root})"
        roots.append(
            (f"{demand} <= integrals[{knot + 1}]", f"{double(start)} + {step}")
        )
    return first_match(roots, otherwise="1D")
