"""Access to a lender's portfolio, stored as a folder of Parquet tables."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from scoremill.errors import InputError
from scoremill.operators.binning import Binning
from scoremill.operators.features import feature_kinds, has_column, require_columns
from scoremill.operators.history import (
    HISTORIES,
    INSTALLMENTS,
    HistorySpec,
    HistoryTables,
    attach_history,
)
from scoremill.operators.scorecard import Scorecard
from scoremill.session import run_concurrently
from scoremill.settings import KEY
from scoremill.sources.files import child, escape_glob, is_file, is_folder
from scoremill.sources.models import (
    get_binnings,
    load_bins,
    read_scorecards,
    get_scorecard,
)
from scoremill.sources.tables import read_table

APPLICATIONS = "applications"
INCOMING_APPLICATIONS = "incoming_applications"
LOAN_OUTCOMES = "loan_outcomes"
FEATURE_BINS = "feature_bins"
SCORECARD_TERMS = "scorecard_terms"


@dataclass(frozen=True)
class Portfolio:
    """Lazily loaded tables in ``folder``, each stored as a file or folder named according to ``pattern``."""

    spark: SparkSession
    folder: str
    pattern: str = "{}.parquet"

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return child(self.folder, self.pattern.format(table_name))

    def table(self, table_name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.path(table_name))

    @cached_property
    def applications(self) -> DataFrame:
        """Labelled historical applications, one row per application."""
        return self.table(APPLICATIONS)

    @cached_property
    def incoming(self) -> DataFrame:
        """Messages with new, unlabelled applications."""
        return self.table(INCOMING_APPLICATIONS)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Loan outcomes, which arrive months later and provide the labels for incoming applications."""
        return self.table(LOAN_OUTCOMES)

    def history(self, spec: HistorySpec) -> DataFrame:
        """Read one history table. If the payment sequence column is missing, derive it from file path and row index."""
        df, [sequence_column] = self.table(spec.table), INSTALLMENTS.order
        if sequence_column in spec.order and not has_column(df, sequence_column):
            return df.withColumn(
                sequence_column, struct("_metadata.file_path", "_metadata.row_index")
            )
        return df

    @cached_property
    def histories(self) -> HistoryTables:
        """All five history tables."""
        tables = run_concurrently(
            self.spark, (partial(self.history, spec) for spec in HISTORIES)
        )
        return dict(zip(HISTORIES, tables, strict=True))

    def fingerprint(self) -> str:
        """Hash the paths, sizes and modification times of the application and history files without opening them."""
        paths = [
            self.path(table_name)
            for table_name in (APPLICATIONS, *(spec.table for spec in HISTORIES))
        ]
        if missing_paths := [
            path
            for path in paths
            if not (is_file(self.spark, path) or is_folder(self.spark, path))
        ]:
            raise InputError(f"there is no Parquet table at {missing_paths[0]}")
        files_df = self.spark.read.load(
            list(map(escape_glob, paths)), "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]

    @cached_property
    def features(self) -> DataFrame:
        """The labelled applications joined with all history features."""
        require_columns(self.applications, APPLICATIONS, [KEY])
        return attach_history(self.applications, self.histories)

    @cached_property
    def bins(self) -> dict[str, Binning]:
        """The active binning rules, keyed by feature."""
        return load_bins(self.spark, self.path(FEATURE_BINS))

    def bins_for(self, df: DataFrame) -> list[Binning]:
        """Return the active binning rules for the features of ``df``, in column order."""
        return get_binnings(self.bins, feature_kinds(df))

    @property
    def form_bins(self) -> list[Binning]:
        """The active binning rules for the application form features, in column order."""
        return self.bins_for(self.applications)

    @cached_property
    def scorecards(self) -> dict[str, Scorecard]:
        """The active scorecards, keyed by name."""
        return read_scorecards(
            self.spark, self.path(FEATURE_BINS), self.path(SCORECARD_TERMS)
        )

    def scorecard(self, name: str) -> Scorecard:
        """Look up an active scorecard by name."""
        return get_scorecard(self.scorecards, name)
