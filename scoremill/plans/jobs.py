"""Named, resumable jobs that run one, two or all three pipeline stages in a run folder.

Stages exchange data only through the folder. A run writes an empty marker file before its first write to a stage and
another after its last. A stage counts as finished only if its latest run wrote both, so partial output is never used,
no matter when a run was interrupted.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import SparkSession

from scoremill.errors import InputError
from scoremill.plans.encode import (
    EncodeResult,
    encode,
    load_kept_weights,
    load_verdicts,
)
from scoremill.plans.model import ModelResult, build_model
from scoremill.plans.outputs import Outputs, log_saved
from scoremill.plans.prepare import (
    FEATURES,
    PrepareResult,
    prepare,
    validate_required_tables,
)
from scoremill.session import run_concurrently
from scoremill.settings import (
    DEFAULT_SETTINGS,
    ENCODE,
    MODEL,
    PREPARE,
    STAGES,
    Settings,
)
from scoremill.sources.files import (
    child,
    list_file_names,
    is_file,
    read_text,
    write_text,
)
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.tables import read_table

log = logging.getLogger(__name__)

JOBS = {
    "prepare": (PREPARE,),
    "encode": (ENCODE,),
    "model-input": (PREPARE, ENCODE),
    "model": (MODEL,),
    "scorecard": (PREPARE, ENCODE, MODEL),
}
DEFAULT_JOB = "model-input"


@dataclass(frozen=True)
class StageRecord:
    """Persisted metadata for a finished stage: its run number, inputs and summary metrics."""

    run: int
    inputs: dict[str, str]
    n_train: int
    n_features: int | None
    metrics: dict[str, float | None]


@dataclass(frozen=True)
class RunFolder:
    """A folder with a subfolder per stage. ``on_saved`` is called with the path of each output once it is written."""

    spark: SparkSession
    folder: str
    on_saved: Callable[[str], None] = log_saved

    def run(
        self,
        job: str = DEFAULT_JOB,
        portfolio: Portfolio | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        resume: bool = False,
    ) -> dict[str, PrepareResult | EncodeResult | ModelResult]:
        """Run the stages of ``job``, overwriting their previous output, and return the result of each stage that ran.

        With ``resume``, a stage is skipped if it finished with the same inputs and no upstream stage has run since.
        The files of ``portfolio`` count as inputs, but are read only if the 'prepare' stage runs.
        """
        if job not in JOBS:
            raise InputError(f"there is no job {job!r}; the jobs are {list(JOBS)}")
        run_number = 1 + max(map(self._latest_run, STAGES))
        results = {}
        for stage in JOBS[job]:
            inputs = settings.of_stage(stage)
            if stage == PREPARE and portfolio:
                inputs |= {
                    "tables": portfolio.path("*"),
                    "files": portfolio.fingerprint(),
                }
            if (
                resume
                and self.is_current(stage)
                and inputs.items() <= self.record(stage).inputs.items()
            ):
                log.info("reusing the finished stage %s", stage)
                continue
            self._require_inputs(stage, portfolio, settings)
            write_text(self.spark, self._marker(stage, run_number, "started"))
            result = results[stage] = self._run_stage(stage, portfolio, settings)
            metrics = result.metrics.asDict() if isinstance(result, ModelResult) else {}
            record = StageRecord(
                run_number, inputs, result.n_train, result.n_features, metrics
            )
            write_text(
                self.spark,
                self._marker(stage, run_number, "json"),
                json.dumps(asdict(record), indent=2),
            )
            write_text(self.spark, self._marker(stage, run_number, "finished"))
        return results

    def outputs(self, stage: str) -> Outputs:
        """Return the output writer for ``stage``."""
        return Outputs(self.spark, child(self.folder, stage), self.on_saved)

    def record(self, stage: str) -> StageRecord | None:
        """Return the metadata for ``stage``, or None if it has never run or its latest run did not finish."""
        run_number = self._latest_run(stage)
        if not is_file(self.spark, self._marker(stage, run_number, "finished")):
            return None
        return StageRecord(
            **json.loads(read_text(self.spark, self._marker(stage, run_number, "json")))
        )

    def is_current(self, stage: str) -> bool:
        """Return whether ``stage`` and all upstream stages are finished, and none is older than its dependency."""
        records = [self.record(name) for name in STAGES[: STAGES.index(stage) + 1]]
        run_numbers = [record.run for record in records if record]
        return len(run_numbers) == len(records) and run_numbers == sorted(run_numbers)

    def _require_inputs(
        self, stage: str, portfolio: Portfolio | None, settings: Settings
    ) -> None:
        if stage == PREPARE:
            if portfolio is None:
                raise InputError(
                    f"the stage {PREPARE!r} needs the folder of raw tables"
                )
            validate_required_tables(portfolio, settings)
        elif not self.is_current(upstream_stage := STAGES[STAGES.index(stage) - 1]):
            raise InputError(
                f"the stage {stage!r} needs a finished, current stage {upstream_stage!r} in {self.folder}"
            )

    def _run_stage(
        self, stage: str, portfolio: Portfolio | None, settings: Settings
    ) -> PrepareResult | EncodeResult | ModelResult:
        if stage == PREPARE:
            return prepare(portfolio, self.outputs(PREPARE), settings)
        features_df = read_table(self.spark, self.outputs(PREPARE).path(FEATURES))
        encode_outputs = self.outputs(ENCODE)
        if stage == ENCODE:
            return encode(features_df, encode_outputs, settings)
        loaders = (
            partial(load, self.spark, encode_outputs.folder)
            for load in (load_kept_weights, load_verdicts)
        )
        selected_weights, selection_results = run_concurrently(self.spark, loaders)
        return build_model(
            features_df,
            [woe.binning for woe in selected_weights],
            self.outputs(MODEL),
            settings,
            verdicts=selection_results,
        )

    def _latest_run(self, stage: str) -> int:
        markers = list_file_names(self.spark, child(self.folder, stage, "runs"))
        return max(
            (
                int(run_number)
                for marker in markers
                if (run_number := marker.split(".")[0]).isdigit()
            ),
            default=0,
        )

    def _marker(self, stage: str, run_number: int, suffix: str) -> str:
        return child(self.folder, stage, "runs", f"{run_number:06d}.{suffix}")
