"""Score raw trips with a previously saved model, without refitting."""

from pyspark.sql import DataFrame

from tripmosaic.clustering.model import SegmentModel
from tripmosaic.errors import InvalidModelError
from tripmosaic.sources.raw import read_raw
from tripmosaic.sources.workspace import Workspace


def load_model(model_workspace: Workspace) -> SegmentModel:
    """Load the caps, scaler and centroids saved in a segmentation run's workspace."""
    scaler_df, centres_df = (
        model_workspace.read(table, needed_by="Scoring")
        for table in ("model_scaler", "centres")
    )
    return SegmentModel.from_tables(scaler_df, centres_df, k=None)


def score_file(
    workspace: Workspace,
    model: SegmentModel,
    raw_path: str,
    table: str = "delivery_labels",
) -> DataFrame:
    """Write and return a label for every valid, deduplicated trip in a raw file."""
    return workspace.write(
        table, model.score_delivery(read_raw(workspace.spark, raw_path))
    )


def verify_labels_match(training_labels_df: DataFrame, rescored_df: DataFrame) -> None:
    """Raise ``InvalidModelError`` unless every training trip has the same cluster in ``rescored_df``."""
    if num_mismatches := training_labels_df.join(
        rescored_df, ["trip_key", "cluster"], "left_anti"
    ).count():
        raise InvalidModelError(
            f"The reloaded model changes {num_mismatches:,} training labels"
        )
