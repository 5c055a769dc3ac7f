"""Refit the segments separately for each month, updating all months in shared passes."""

from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from tripmosaic.clustering.blocks import PointBlocks
from tripmosaic.clustering.centres import Centres
from tripmosaic.clustering.geometry import ClusterSums, cluster_sums, sums_shape
from tripmosaic.functions.clock import PICKUP_MONTH
from tripmosaic.sources.small import collect_bounded_rows, create_small_df

MONTHLY_ITERATIONS = 10

# Bad timestamps can produce arbitrarily many months. Processing 100 years per batch bounds the task payload.
MONTHS_AT_ONCE = 1_200


def refit_by_month(
    scaled: DataFrame, start: Centres, iterations: int = MONTHLY_ITERATIONS
) -> DataFrame:
    """Return each month's centres after a fixed number of Lloyd iterations from ``start`` on that month's trips.

    Trips are not repartitioned by month: each task aggregates whichever months it holds, so a skewed month
    is spread across all tasks. ``scaled`` must contain ``pickup_datetime`` as well as the features.
    """
    with_month_df = scaled.selectExpr("*", f"unix_date({PICKUP_MONTH}) AS month")
    months = sorted(
        row.month
        for row in collect_bounded_rows(
            with_month_df.select("month").distinct(), "A calendar"
        )
    )
    rows = []
    for month_batch in batched(months, MONTHS_AT_ONCE):
        batch_df = with_month_df.filter(
            f"month BETWEEN {month_batch[0]} AND {month_batch[-1]}"
        )
        with PointBlocks(batch_df, ("month", *start.features)) as points:
            monthly_stats = _cluster_sums_by_month(
                points, dict.fromkeys(month_batch, start.coordinates)
            )
            for _ in range(iterations):
                monthly_stats = _cluster_sums_by_month(
                    points, {m: sums.means for m, sums in monthly_stats.items()}
                )
        for month, stats in monthly_stats.items():
            shifts = np.linalg.norm(stats.centres - start.coordinates, axis=1)
            cluster_rows = zip(
                stats.centres.tolist(), shifts, stats.sizes, stats.inertias, strict=True
            )
            rows += [
                (month, cluster, *values) for cluster, values in enumerate(cluster_rows)
            ]
    schema = "month int, cluster int, centre array<double>, moved double, trips bigint, inertia double"
    centres_df = create_small_df(scaled.sparkSession, rows, schema)
    return centres_df.selectExpr(
        "date_from_unix_date(month) AS pickup_month", "* EXCEPT (month)"
    )


def _cluster_sums_by_month(
    points: PointBlocks, centres: dict[int, np.ndarray]
) -> dict[int, ClusterSums]:
    """Compute cluster sums per month. The first row of each block must hold the month."""

    def aggregate_block(block: np.ndarray) -> list[np.ndarray]:
        block_months = set(np.unique(block[0]))
        return [
            (
                cluster_sums(block[1:, block[0] == month], [model])[0]
                if month in block_months
                else np.zeros(sums_shape(model))
            )
            for month, model in centres.items()
        ]

    totals = points.total(
        aggregate_block, [sums_shape(model) for model in centres.values()]
    )
    return {
        month: ClusterSums(model, sums)
        for (month, model), sums in zip(centres.items(), totals, strict=True)
    }
