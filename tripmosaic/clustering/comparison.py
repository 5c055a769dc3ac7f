"""Compare saved models with different k on the same trips, evaluating all models in shared passes."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.clustering.blocks import PointBlocks, measure
from tripmosaic.clustering.centres import Centres
from tripmosaic.clustering.geometry import membership
from tripmosaic.clustering.selection import INERTIA_DROP, peak_flag_exprs
from tripmosaic.clustering.silhouette import squared_silhouettes
from tripmosaic.columns import FEATURES, LOGGED_MEASURES
from tripmosaic.functions.expressions import exprs, percent, explode_rows
from tripmosaic.functions.naming import LABEL_METRICS, UNCLASSIFIED, segment_label
from tripmosaic.functions.vectors import as_block, vector
from tripmosaic.operators.distributions import QUARTILES, Distribution
from tripmosaic.operators.quantiles import quantile_table
from tripmosaic.operators.scaling import Scaler
from tripmosaic.operators.segments import with_size_balance
from tripmosaic.sources.small import create_small_df

# Allowed quartile rank error, as a fraction of the cluster's trip count.
RANK_ERROR = 0.0005


class ModelComparison:
    """Reports that compare k-means models on the same trips.

    ``trips`` holds unscaled features; ``models`` are keyed by k and use the feature space of ``scaler``.
    A cell is a group of trips with the same cluster assignment under every model. There are few cells,
    so the reports pre-aggregate by cell before exploding to one row per model.
    """

    def __init__(self, trips: DataFrame, scaler: Scaler, models: Mapping[int, Centres]):
        self.trips = trips
        self.scaler = scaler
        self.centres = {k: model.coordinates for k, model in models.items()}
        self._cell = [f"k{k}" for k in models]

    def elbow(self) -> DataFrame:
        """Return the inertia and number of non-empty clusters per k, without refitting the centres."""
        points = PointBlocks(self.scaler.transform(self.trips))
        rows = [
            (
                k,
                clusters.sizes.sum(),
                np.count_nonzero(clusters.sizes),
                clusters.inertias.sum(),
            )
            for k, clusters in zip(
                self.centres, measure(points, self.centres.values()), strict=True
            )
        ]
        schema = "k int, trips bigint, used_clusters int, inertia double"
        return create_small_df(points.spark, rows, schema).selectExpr("*", INERTIA_DROP)

    def silhouettes(self) -> DataFrame:
        """Return the exact squared-distance silhouette score per k, flagging the best k and local peaks."""
        with PointBlocks(self.scaler.transform(self.trips)) as points:
            scores = squared_silhouettes(points, measure(points, self.centres.values()))
        rows = [
            (k, score.overall) for k, score in zip(self.centres, scores, strict=True)
        ]
        scores_df = create_small_df(
            points.spark, rows, "k int, silhouette_squared double"
        )
        return scores_df.selectExpr("*", *peak_flag_exprs("silhouette_squared"))

    def sizes(self) -> DataFrame:
        """Return the size and share of each non-empty cluster, and each model's size balance."""
        cells_df = (
            self._with_clusters().groupBy(*self._cell).agg(F.expr("count(*) AS trips"))
        )
        sizes_df = (
            self._per_model(cells_df)
            .groupBy("k", "cluster")
            .agg(F.expr("sum(trips) AS trips"))
        )
        share_expr = (
            f"{percent('trips', 'sum(trips) OVER (PARTITION BY k)')} AS share_pct"
        )
        return with_size_balance(sizes_df.selectExpr("*", share_expr), per="k")

    def labels(self) -> DataFrame:
        """Return each cluster's segment label, flagging those that are classified and unique within the model."""
        sum_exprs = (f"sum({metric}) AS {metric}" for metric in LABEL_METRICS)
        cells_df = (
            self._with_clusters()
            .groupBy(*self._cell)
            .agg(*exprs("count(*) AS trips", *sum_exprs))
        )
        mean_exprs = (
            f"sum({metric}) / sum(trips) AS {metric}_mean" for metric in LABEL_METRICS
        )
        label_count_expr = "count(*) OVER (PARTITION BY k, segment_label)"
        return (
            self._per_model(cells_df)
            .groupBy("k", "cluster")
            .agg(*exprs(*mean_exprs))
            .selectExpr("*", f"{segment_label()} AS segment_label")
            .selectExpr(
                "*",
                f"segment_label != '{UNCLASSIFIED}' AND {label_count_expr} = 1 AS is_distinct",
            )
        )

    def quartiles(self) -> DataFrame:
        """Return approximate quartiles of miles, fare and duration per cluster, within ``RANK_ERROR``."""
        group_keys = ("k", "cluster", "measure")
        cell_distribution = Distribution.of(
            self._with_clusters(), LOGGED_MEASURES, by=self._cell
        )
        quartiles_df = quantile_table(
            self._per_model(cell_distribution.counts),
            group_keys,
            QUARTILES,
            "trips",
            RANK_ERROR,
        )
        return quartiles_df.withColumnRenamed("total", "n")

    def flows(self) -> DataFrame:
        """Return how each cluster's trips are distributed over the clusters of the k + 1 model."""
        transitions_expr = explode_rows(
            {"k": str(k), "from_cluster": f"k{k}", "to_cluster": f"k{k + 1}"}
            for k in self.centres
            if k + 1 in self.centres
        )
        share_expr = percent("trips", "sum(trips) OVER (PARTITION BY k, from_cluster)")
        rank_expr = "row_number() OVER (PARTITION BY k, to_cluster ORDER BY trips DESC, from_cluster)"
        return (
            self._with_clusters()
            .groupBy(*self._cell)
            .agg(F.expr("count(*) AS trips"))
            .selectExpr(transitions_expr, "trips")
            .groupBy("k", "from_cluster", "to_cluster")
            .agg(F.expr("sum(trips) AS trips"))
            .selectExpr(
                "*", f"{share_expr} AS share_pct", f"{rank_expr} = 1 AS is_main_source"
            )
        )

    def _per_model(self, cells_df: DataFrame) -> DataFrame:
        """Explode each row into one row per model, adding ``k`` and the assigned ``cluster``."""
        return cells_df.selectExpr(
            "*", explode_rows({"k": str(k), "cluster": f"k{k}"} for k in self.centres)
        )

    def _with_clusters(self) -> DataFrame:
        """Return the trips with one cluster assignment column per model: ``k2``, ``k3`` and so on.

        Dozens of centres are too many for Spark codegen; a matrix product per Arrow batch is faster.
        """
        models = dict(zip(self._cell, self.centres.values(), strict=True))

        @F.arrow_udf(", ".join(f"{name} int" for name in models))
        def assign_clusters(vectors: pa.Array) -> pa.Array:
            block = as_block(vectors)
            labels = (
                np.arange(len(model)) @ membership(block, model)
                for model in models.values()
            )
            return pa.StructArray.from_arrays(
                [label.astype(np.int32) for label in labels], list(models)
            )

        scaling_exprs = self.scaler.formulas()
        scaled_vector = F.expr(
            vector(scaling_exprs.get(name, name) for name in FEATURES)
        )
        return self.trips.withColumn("clusters", assign_clusters(scaled_vector)).select(
            "*", "clusters.*"
        )
