"""Define and apply binning rules. Rules run as a single projection, with no shuffle or Python worker."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scoremill.functions.sql_text import (
    Constant,
    split_case_codegen,
    identifier,
    literal,
)
from scoremill.operators.features import NUMERIC, require_columns

MISSING_BUCKET = -1
OTHER_BUCKET = -2


@dataclass(frozen=True)
class Binning:
    """A rule that maps one feature's values to buckets. Null and NaN always map to ``MISSING_BUCKET``.

    A numeric value's bucket is the number of ``cuts`` at or below it, after rounding to ``decimals`` if set. Strings
    are matched exactly against ``categories``; unmatched strings map to ``other_bucket``.
    """

    feature: str
    kind: str
    cuts: tuple[float, ...] = ()
    categories: tuple[tuple[str, int], ...] = ()
    other_bucket: int = OTHER_BUCKET
    decimals: int | None = None

    @property
    def buckets(self) -> list[int]:
        """All possible buckets in ascending order. A bucket's index in this list is its *slot*."""
        if self.kind == NUMERIC:
            return [MISSING_BUCKET, *range(len(self.cuts) + 1)]
        return sorted(
            {
                MISSING_BUCKET,
                self.other_bucket,
                *(bucket for _, bucket in self.categories),
            }
        )

    @property
    def thresholds(self) -> list[float]:
        """The equivalent cut points for unrounded values, which avoid rounding every row."""
        if self.decimals is None:
            return [float(cut) for cut in self.cuts]
        return [_rounding_lower_bound(cut, self.decimals) for cut in self.cuts]

    @property
    def value_sql(self) -> str:
        """The SQL expression that casts the feature to the rule's comparison type."""
        return f"{'double' if self.kind == NUMERIC else 'string'}({identifier(self.feature)})"

    def lookup_sql(self, map_bucket: Callable[[int], Constant] = int) -> str:
        """Build a CASE expression that returns ``map_bucket(bucket)`` for each row, by default the bucket itself."""
        value = self.value_sql
        if self.kind == NUMERIC:
            # Null and NaN both fall through to ELSE, since Spark orders NaN above infinity.
            cases = [
                (f"{value} < {literal(threshold)}", bucket)
                for bucket, threshold in enumerate(self.thresholds)
            ]
            cases.append((f"{value} <= {literal(math.inf)}", len(self.cuts)))
        else:
            groups = ((self._texts_of(bucket), bucket) for bucket in self.buckets)
            cases = [
                (f"{value} IN ({', '.join(map(literal, categories))})", bucket)
                for categories, bucket in groups
                if categories
            ]
            cases.append((f"{value} IS NOT NULL", self.other_bucket))
        branches = " ".join(
            f"WHEN {condition} THEN {literal(map_bucket(bucket))}"
            for condition, bucket in cases
        )
        return f"CASE {branches} ELSE {literal(map_bucket(MISSING_BUCKET))} END"

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return the slot of each value, for tasks that already have the ``value_sql`` column as an Arrow array."""
        if self.kind == NUMERIC:
            numbers = values.to_numpy(zero_copy_only=False)
            return np.where(
                np.isnan(numbers),
                0,
                np.searchsorted(self.thresholds, numbers, side="right") + 1,
            )
        categories = pa.array(
            [category for category, _ in self.categories] + [None], values.type
        )
        buckets = [bucket for _, bucket in self.categories] + [
            MISSING_BUCKET,
            self.other_bucket,
        ]
        return np.searchsorted(self.buckets, buckets)[
            pc.index_in(values, categories).fill_null(len(categories)).to_numpy()
        ]

    def describe(self, bucket: int) -> str:
        """Return a human-readable label for ``bucket``, for use in a points table."""
        if bucket == MISSING_BUCKET:
            return "missing"
        if bucket not in self.buckets:
            return "no value"
        if self.kind == NUMERIC:
            bounds = [-math.inf, *self.cuts, math.inf]
            return f"[{bounds[bucket]:.12g}, {bounds[bucket + 1]:.12g})"
        others = ["any other text"] if bucket == self.other_bucket else []
        return ", ".join([*map(repr, self._texts_of(bucket)), *others])

    def _texts_of(self, bucket: int) -> list[str]:
        return [
            category
            for category, category_bucket in self.categories
            if category_bucket == bucket
        ]


def _rounding_lower_bound(cut: float, decimals: int) -> float:
    """Return the smallest double that Spark's ``round`` (half away from zero) rounds to at least ``cut``."""
    unit = Fraction(1, 10**decimals)
    midpoint = (math.ceil(Fraction(str(cut)) / unit) - Fraction(1, 2)) * unit
    nearest = float(midpoint)
    decimal_value = Fraction(str(nearest))
    reaches_cut = (
        decimal_value >= midpoint if midpoint > 0 else decimal_value > midpoint
    )
    return nearest if reaches_cut else math.nextafter(nearest, math.inf)


def require_features(df: DataFrame, binnings: Iterable[Binning]) -> None:
    """Validate that ``df`` has every feature the rules need, with a numeric type where required."""
    kinds = {binning.feature: binning.kind for binning in binnings}
    require_columns(
        df,
        "the input",
        present=kinds,
        numeric=[name for name in kinds if kinds[name] == NUMERIC],
    )


def apply_buckets(
    df: DataFrame, binnings: Sequence[Binning], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by each feature column with its values replaced by buckets."""
    require_features(df, binnings)
    return select_lookups(
        df, {binning.feature: binning.lookup_sql() for binning in binnings}, keep
    )


def select_lookups(
    df: DataFrame, lookups: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by a named column per SQL expression built on ``Binning.lookup_sql``."""
    named_exprs = zip(lookups, split_case_codegen(lookups.values()), strict=True)
    return df.selectExpr(
        *map(identifier, keep),
        *(f"{lookup} AS {identifier(name)}" for name, lookup in named_exprs),
    )
