"""Access to the tables in a data directory and the intermediate results shared by many queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.clustering.centres import Centres
from tripmosaic.clustering.comparison import ModelComparison
from tripmosaic.clustering.model import SegmentModel
from tripmosaic.columns import CANDIDATE_FEATURES, EXTRA_SOURCES, FEATURE_SOURCES
from tripmosaic.operators import cleaning, features
from tripmosaic.operators.scaling import Scaler
from tripmosaic.parallel import run_concurrently
from tripmosaic.plans.segmentation import SegmentationPipeline
from tripmosaic.sources.raw import read_parquet, read_raw
from tripmosaic.sources.workspace import Workspace


@dataclass(frozen=True)
class Dataset:
    """A data directory in which each table is a Parquet file or directory named ``<table>.parquet``.

    The tables are ``trips``, ``trip_feed``, ``old_trips``, ``city_zones``, ``saved_scaler`` and
    ``saved_centres``. Only the tables that a query reads need to exist.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return read_parquet(self.spark, self.path(table))

    def raw(self, table: str = "trips") -> DataFrame:
        return read_raw(self.spark, self.path(table))

    def segmentation(self, output_dir: str | None, **settings) -> SegmentationPipeline:
        """Build the six-step segmentation pipeline that reads ``trips`` and writes to ``output_dir``."""
        return SegmentationPipeline(
            Workspace(self.spark, output_dir), self.path("trips"), **settings
        )

    def cleaned(self, *extra_columns: str, table: str = "trips") -> DataFrame:
        """Return strictly cleaned trips, pruned to the key, feature source columns and ``extra_columns``."""
        columns = ("trip_key", *FEATURE_SOURCES, *extra_columns)
        return cleaning.clean_strict(self.raw(table), columns, keep_uncapped=True)

    def features(self, table: str = "trips") -> DataFrame:
        return features.encode(self.cleaned(table=table))

    def candidates(self) -> DataFrame:
        return features.encode(self.cleaned(*EXTRA_SOURCES), CANDIDATE_FEATURES)

    def scaled(self) -> DataFrame:
        """Fit a scaler on the full feature table and return the scaled features."""
        features_df = self.features()
        return Scaler.fit(features_df).transform(features_df)

    def saved_scaler(self) -> Scaler:
        return Scaler.from_table(self.table("saved_scaler"))

    def saved_model(self) -> SegmentModel:
        """Load the seven-cluster model from the saved scaler and centres."""
        return SegmentModel.from_tables(
            self.table("saved_scaler"), self.table("saved_centres")
        )

    def model_and_cleaned(self, *extra_columns: str) -> tuple[SegmentModel, DataFrame]:
        return tuple(
            run_concurrently(
                self.spark, self.saved_model, lambda: self.cleaned(*extra_columns)
            )
        )

    def labelled(self, *extra_columns: str) -> DataFrame:
        """Return cleaned trips with their features and the cluster assigned by the saved model."""
        model, cleaned_df = self.model_and_cleaned(*extra_columns)
        return model.label(cleaned_df)

    def saved_models(self) -> ModelComparison:
        """Load all saved models for comparison on the cleaned trips."""
        cleaned_df, scaler, models = run_concurrently(
            self.spark,
            self.cleaned,
            self.saved_scaler,
            lambda: Centres.all_from_table(self.table("saved_centres")),
        )
        return ModelComparison(features.with_features(cleaned_df), scaler, models)
