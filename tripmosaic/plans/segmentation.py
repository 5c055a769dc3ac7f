"""The segmentation pipeline: six numbered steps that exchange data only through workspace tables."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmosaic.clustering.centres import DEFAULT_K
from tripmosaic.clustering.selection import SWEEP_KS
from tripmosaic.errors import MissingInputError
from tripmosaic.operators.sampling import SEED
from tripmosaic.plans import exploration, modelling, preparation
from tripmosaic.sources.scratch import scratch_scope
from tripmosaic.sources.workspace import Workspace

log = logging.getLogger(__name__)

STEPS = {1: "explore", 2: "clean", 3: "encode", 4: "scale", 5: "model", 6: "evaluate"}


@dataclass(frozen=True)
class SegmentationPipeline:
    """Pipeline with one independently runnable method per step, and ``run`` to execute several steps.

    ``thorough`` enables full exploration, lenient cleaning and reports from every step.
    ``sample_size`` limits scaling, modelling and evaluation to a random sample of the trips.
    """

    workspace: Workspace
    raw_path: str | None = None
    thorough: bool = False
    k: int = DEFAULT_K
    sweep_ks: Sequence[int] = SWEEP_KS
    sample_size: int | None = None
    seed: int = SEED

    def explore(self) -> DataFrame:
        explore_fn = (
            exploration.explore_fully if self.thorough else exploration.explore_quickly
        )
        return explore_fn(self.workspace, self._raw())

    def clean(self) -> DataFrame:
        clean_fn = (
            preparation.clean_leniently if self.thorough else preparation.clean_strictly
        )
        return clean_fn(self.workspace, self._raw())

    def encode(self) -> DataFrame:
        return preparation.build_features(self.workspace, reports=self.thorough)

    def scale(self) -> DataFrame:
        return preparation.scale_features(
            self.workspace, self.sample_size, self.seed, self.thorough
        )

    def model(self) -> DataFrame:
        labels_df = modelling.train(self.workspace, self.k, self.seed, self.sweep_ks)
        modelling.project(self.workspace, self.seed)
        return labels_df

    def evaluate(self) -> DataFrame:
        modelling.evaluate(self.workspace)
        return modelling.summarise_run(self.workspace)

    def run(
        self, steps: Iterable[int] = STEPS, skip_exploration: bool = False
    ) -> dict[int, DataFrame]:
        """Run the selected steps in ascending order and return each step's main output table.

        Raises ``MissingInputError`` at the first step whose input is missing. Outputs of earlier
        steps are preserved, so a later run can resume from them.
        """
        return dict(
            self.run_stepwise(
                step for step in steps if step != 1 or not skip_exploration
            )
        )

    def run_stepwise(self, steps: Iterable[int]) -> Iterator[tuple[int, DataFrame]]:
        """Like ``run``, but yield each step's number and output table as soon as the step completes."""
        selected_steps = sorted(set(steps))
        if unknown_steps := [step for step in selected_steps if step not in STEPS]:
            raise ValueError(f"There are no steps {unknown_steps}; choose from {STEPS}")
        for step in selected_steps:
            step_label = f"Step {step} ({STEPS[step]})"
            log.info("%s starts", step_label)
            try:
                with scratch_scope(self.workspace.spark):
                    output_df = getattr(self, STEPS[step])()
            except MissingInputError as error:
                raise MissingInputError(error.path, step_label) from None
            yield step, output_df

    def _raw(self) -> str:
        if not self.raw_path:
            raise MissingInputError("the path of the raw trips")
        return self.raw_path
