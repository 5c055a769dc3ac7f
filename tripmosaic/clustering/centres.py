"""A fitted k-means model, with table serialisation and cluster assignment."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmosaic.columns import (
    EXTRA_FEATURES,
    FEATURES,
    to_ddl,
    existing_columns,
    require_columns,
)
from tripmosaic.errors import InvalidModelError
from tripmosaic.functions.expressions import double, explode_rows
from tripmosaic.sources.small import collect_bounded_rows, create_small_df

# Default number of segments (clusters).
DEFAULT_K = 7


@dataclass(frozen=True, eq=False)
class Centres:
    """K-means cluster centres. Row i of ``coordinates`` is the centre of cluster i, in ``features`` order."""

    coordinates: np.ndarray
    features: tuple[str, ...] = FEATURES

    @property
    def k(self) -> int:
        return len(self.coordinates)

    @classmethod
    def all_from_table(cls, centres_df: DataFrame) -> dict[int, Self]:
        """Load all models from a table of centres, keyed by ascending k. Features are matched by name."""
        require_columns(centres_df, ("k", "cluster_no", *FEATURES), "Loading a model")
        if extra_features := existing_columns(centres_df, EXTRA_FEATURES):
            raise InvalidModelError(
                f"The saved centres have further features: {extra_features}"
            )
        rows_by_k = defaultdict(list)
        for row in collect_bounded_rows(
            centres_df.select("k", "cluster_no", *FEATURES), "A table of centres"
        ):
            if None in row or not np.isfinite(row).all():
                raise InvalidModelError(f"A saved centre has a missing value: {row}")
            rows_by_k[row.k].append(row)
        models = {}
        for k, rows in sorted(rows_by_k.items()):
            rows.sort()
            cluster_ids = [row.cluster_no for row in rows]
            if cluster_ids != list(range(k)):
                raise InvalidModelError(
                    f"The model with k = {k} has the clusters {cluster_ids}"
                )
            models[k] = cls(np.array([row[2:] for row in rows], dtype=float))
        return models

    @classmethod
    def from_table(cls, centres_df: DataFrame, k: int | None = DEFAULT_K) -> Self:
        """Load the model with ``k`` clusters, or the table's only model if ``k`` is None."""
        models = cls.all_from_table(centres_df)
        if k is None and len(models) == 1:
            (k,) = models
        if k not in models:
            raise InvalidModelError(
                f"No saved model has k = {k}; there are {list(models)}"
            )
        return models[k]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre with ``k``, ``cluster_no``, the feature columns and ``feature_order``."""
        types = {
            "k": "int",
            "cluster_no": "int",
            **dict.fromkeys(self.features, "double"),
        }
        types["feature_order"] = "array<string>"
        rows = [
            (self.k, i, *centre, self.features)
            for i, centre in enumerate(self.coordinates.tolist())
        ]
        return create_small_df(spark, rows, to_ddl(types))

    def assign(
        self,
        points: DataFrame,
        scaling_exprs: Mapping[str, str] | None = None,
        runner_up: bool = False,
    ) -> DataFrame:
        """Add the nearest ``cluster`` and its ``squared_distance``. Ties go to the lowest cluster id.

        ``scaling_exprs`` maps unscaled features to the SQL expressions that scale them; ``runner_up``
        also adds the second-nearest cluster. The centres are inlined as literals in a generated
        projection, so this needs no join or shuffle and works on streaming DataFrames.
        """
        feature_exprs = {
            f"_scaled_{name}": (scaling_exprs or {}).get(name, name)
            for name in self.features
        }
        distance_exprs = (
            " + ".join(
                f"pow({col} - {double(coord)}, 2)"
                for col, coord in zip(feature_exprs, centre, strict=True)
            )
            for centre in self.coordinates
        )
        scaled_df = points.selectExpr(
            "*", *(f"double({expr}) AS {col}" for col, expr in feature_exprs.items())
        )
        labelled_df = _with_argmin(
            scaled_df, distance_exprs, "cluster", "squared_distance"
        )
        if runner_up:
            runner_up_exprs = (
                f"IF(cluster = {i}, NULL, _candidates[{i}])" for i in range(self.k)
            )
            labelled_df = _with_argmin(
                labelled_df, runner_up_exprs, "runner_up", "runner_up_squared_distance"
            )
        return labelled_df.drop("_candidates", *feature_exprs)


def _with_argmin(
    df: DataFrame, candidate_exprs: Iterable[str], index_col: str, value_col: str
) -> DataFrame:
    """Add the ``_candidates`` array, plus the index and value of its first minimum.

    The index and value are emitted by a generator to block predicate pushdown. Otherwise the optimiser
    would push later filters down and inline the whole distance expression into them many times.
    """
    min_expr = "array_min(_candidates)"
    argmin_expr = explode_rows(
        [
            {
                index_col: f"int(array_position(_candidates, {min_expr})) - 1",
                value_col: min_expr,
            }
        ]
    )
    return df.withColumn(
        "_candidates", F.expr(f"array({', '.join(candidate_exprs)})")
    ).selectExpr("*", argmin_expr)
