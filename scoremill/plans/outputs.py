"""Write the outputs and reports of a pipeline stage."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scoremill.session import run_concurrently
from scoremill.sources.files import child
from scoremill.sources.tables import computed, write_report

log = logging.getLogger(__name__)


def log_saved(path: str) -> None:
    """Log the path of a saved output. This is the default progress callback."""
    log.info("saved %s", path)


@dataclass(frozen=True)
class Outputs:
    """Writes named outputs to ``folder``. ``on_saved`` is called with the path of each output once it is written."""

    spark: SparkSession
    folder: str
    on_saved: Callable[[str], None] = log_saved

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return child(self.folder, name)

    def save(self, writers: Mapping[str, Callable[[str], Any]]) -> dict[str, Any]:
        """Run the writers concurrently, passing each its output path, and return their results by name."""

        def save_output(name: str) -> Any:
            result = writers[name](self.path(name))
            self.on_saved(self.path(name))
            return result

        return dict(
            zip(
                writers,
                run_concurrently(
                    self.spark, (partial(save_output, name) for name in writers)
                ),
                strict=True,
            )
        )


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Materialize a small report once, log it, write it as CSV and return it."""
    report = computed(report)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s", path.rsplit("/", 1)[-1], report.toPandas().to_string(index=False)
        )
    write_report(report, path)
    return report
