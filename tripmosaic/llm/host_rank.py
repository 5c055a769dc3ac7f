"""Compute host trust and distrust scores with personalised PageRank over the host link graph.

Reputable hosts rarely link to spam, so trust propagates along links from trusted seeds (TrustRank; Gyongyi,
Garcia-Molina and Pedersen, 2004). Hosts that link to spam are suspect, so distrust propagates along reversed
links from blocked seeds. Both random walks share the same joins.
"""

from pyspark.sql import DataFrame

from tripmosaic.functions.expressions import double, exprs, explode_rows
from tripmosaic.operators.joins import lookup_join
from tripmosaic.sources.scratch import materialise, release_materialised, scratch_scope

WALK_KEYS = ["host", "is_trust"]


def host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``trust`` and ``distrust`` for each ``host`` reached by either random walk.

    Each score sums to 1 if its walk has a seed. ``links`` contains (source, target) hosts; duplicates, nulls
    and self-loops are ignored. ``seeds`` contains (host, is_trust). A walk restarts at its seeds with
    probability 1 - ``damping`` and at dangling nodes. Iteration stops once the fraction of mass left to
    propagate is within ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance positive"
        )
    with scratch_scope(links.sparkSession) as persist:
        transitions = materialise(_build_transitions(links, damping))
        state = materialise(
            seeds.select(WALK_KEYS)
            .dropna()
            .distinct()
            .selectExpr("*", "1D AS rank", "1D AS moving")
        )
        while True:
            totals = (
                state.groupBy("is_trust")
                .agg(*exprs("sum(rank)", "sum(moving)", "count(*)"))
                .collect()
            )
            if all(
                residual <= tolerance * (1 - damping) * rank
                for _, rank, residual, _ in totals
            ):
                break
            num_state_rows = sum(num_hosts for *_, num_hosts in totals)
            state, previous_state = (
                materialise(_propagate_mass(state, transitions, num_state_rows)),
                state,
            )
            release_materialised(previous_state)

        # Redistributing dangling-node mass to the seeds only rescales the result, so normalising by the total
        # accounts for it.
        total_mass = {True: 1.0, False: 1.0} | {
            is_trust: rank for is_trust, rank, *_ in totals
        }
        score_exprs = exprs(
            f"sum(if(is_trust, rank, 0)) / {double(total_mass[True])} AS trust",
            f"sum(if(is_trust, 0, rank)) / {double(total_mass[False])} AS distrust",
        )
        return persist(state.groupBy("host").agg(*score_exprs))


def _build_transitions(links: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability (``share``) from each host to each ``neighbour``, per walk."""
    edges_expr = explode_rows(
        [
            {"host": "source", "is_trust": "true", "neighbour": "target"},
            {"host": "target", "is_trust": "false", "neighbour": "source"},
        ]
    )
    distinct_links = materialise(
        links.select("source", "target").filter("source != target").distinct()
    )
    edges = distinct_links.selectExpr(edges_expr)
    degrees = materialise(edges.groupBy(WALK_KEYS).count())
    return lookup_join(edges, degrees, WALK_KEYS, degrees.count()).selectExpr(
        *WALK_KEYS, "neighbour", f"{double(damping)} / count AS share"
    )


def _propagate_mass(
    state: DataFrame, transitions: DataFrame, num_state_rows: int
) -> DataFrame:
    """Propagate the residual mass by one hop.

    Skew from high-degree hosts is handled by salting for outgoing edges and partial aggregation for incoming.
    """
    contributions = (
        lookup_join(
            transitions,
            state.filter("moving > 0").drop("rank"),
            WALK_KEYS,
            num_state_rows,
        )
        .filter("moving IS NOT NULL")
        .selectExpr("neighbour", "is_trust", "share * moving", "share * moving")
    )
    current_ranks = state.selectExpr(*WALK_KEYS, "rank", "0D AS moving")
    return (
        current_ranks.union(contributions)
        .groupBy(WALK_KEYS)
        .agg(*exprs("sum(rank) AS rank", "sum(moving) AS moving"))
    )
