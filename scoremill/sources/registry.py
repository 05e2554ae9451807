"""Model registry that stores scorecard versions and tracks which one is in production."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from scoremill.operators.scorecard import Scorecard
from scoremill.sources.files import child, list_entry_names, list_file_names, write_text
from scoremill.sources.models import save_scorecards


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of immutable model versions, each stored in a numbered folder.

    A promotion writes a single empty marker file, so an interrupted job leaves the previous model in production.
    """

    spark: SparkSession
    folder: str

    def add(self, name: str, scorecard: Scorecard) -> int:
        """Register a model with its bins and weights, without promoting it. Returns the new version number."""
        version = 1 + max(
            map(int, list_entry_names(self.spark, child(self.folder, "versions"))),
            default=0,
        )
        save_scorecards(self.spark, {name: scorecard}, self.path(version))
        return version

    def promote(self, version: int) -> None:
        """Promote a version to production. To roll back, promote an earlier version."""
        write_text(
            self.spark,
            child(
                self.folder, "promotions", f"{len(self._promotions()):06d}-{version}"
            ),
        )

    def in_service(self) -> str | None:
        """Return the model folder of the most recently promoted version, or ``None`` if there is none."""
        promotions = self._promotions()
        return self.path(int(promotions[-1].split("-")[1])) if promotions else None

    def path(self, version: int) -> str:
        """Return the model folder of a version."""
        return child(self.folder, "versions", f"{version:06d}")

    def _promotions(self) -> list[str]:
        return list_file_names(self.spark, child(self.folder, "promotions"))
