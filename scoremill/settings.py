"""Configuration parameters and defaults for a scorecard build."""

from dataclasses import dataclass, field, fields
from datetime import date
from typing import Any

from scoremill.errors import InputError

KEY = "sk_id_curr"
LABEL = "target"
APPLIED_AT = "applied_at"

SPLIT = "split"
TRAIN = "train"
TEST = "test"

PREPARE = "prepare"
ENCODE = "encode"
MODEL = "model"
STAGES = (PREPARE, ENCODE, MODEL)


def _setting_field(default: Any, stage: str, description: str) -> Any:
    return field(default=default, metadata={"stage": stage, "meaning": description})


@dataclass(frozen=True)
class Settings:
    """Build parameters, each tagged with the first stage it affects. Every field is exposed as a CLI option."""

    key: str = _setting_field(
        KEY, PREPARE, "column that identifies an application in every table"
    )
    label: str = _setting_field(
        LABEL, PREPARE, "column that holds 1 for a default and 0 otherwise"
    )
    time_column: str = _setting_field(
        APPLIED_AT, PREPARE, "column that dates an application"
    )
    sample_share: float | None = _setting_field(
        0.5, PREPARE, "share of the applications to draw, or none to use all"
    )
    test_share: float = _setting_field(
        0.2, PREPARE, "share of the drawn applications held out at random"
    )
    test_from: date | None = _setting_field(
        None, PREPARE, "hold out the applications from this day on, not random ones"
    )
    seed: int = _setting_field(42, PREPARE, "seed of every random draw")

    max_prebins: int = _setting_field(
        40, ENCODE, "most intervals that the tree may cut a numeric feature into"
    )
    min_prebin_share: float = _setting_field(
        0.001, ENCODE, "least share of all rows in one such interval"
    )
    rare_share: float = _setting_field(
        0.02, ENCODE, "categories below this share of a feature's values are pooled"
    )
    max_buckets: int = _setting_field(
        5, ENCODE, "most final buckets per feature, besides the one for missing values"
    )
    min_bucket_share: float = _setting_field(
        0.05, ENCODE, "least share of a feature's values in one final bucket"
    )
    iv_threshold: float = _setting_field(
        0.05, ENCODE, "a feature needs an information value above this"
    )
    corr_limit: float = _setting_field(
        0.6, ENCODE, "a feature may not correlate above this with an earlier kept one"
    )

    penalty: float = _setting_field(
        1.0, MODEL, "weight of half the squared coefficients, added to the summed loss"
    )
    p_value_threshold: float = _setting_field(
        0.05, MODEL, "features with a p-value above this leave the final fit"
    )
    points_to_double: float = _setting_field(
        20.0, MODEL, "points that double the odds of repayment"
    )
    base_score: float = _setting_field(
        100.0, MODEL, "score of an application at the base odds"
    )
    base_odds: float = _setting_field(
        1.0, MODEL, "odds of repayment, good to bad, that earn the base score"
    )

    def __post_init__(self) -> None:
        checks = {
            "sample_share must lie in (0, 1]": self.sample_share is None
            or 0 < self.sample_share <= 1,
            "test_share must lie in (0, 1)": 0 < self.test_share < 1,
            "max_prebins and max_buckets must be at least 1": min(
                self.max_prebins, self.max_buckets
            )
            >= 1,
            "min_prebin_share must lie in [0, 1]": 0 <= self.min_prebin_share <= 1,
            "min_bucket_share must lie in [0, 1]": 0 <= self.min_bucket_share <= 1,
            "rare_share must lie in (0, 1]": 0 < self.rare_share <= 1,
            "corr_limit must lie in [0, 1]": 0 <= self.corr_limit <= 1,
            "penalty must not be negative": self.penalty >= 0,
            "p_value_threshold must lie in [0, 1]": 0 <= self.p_value_threshold <= 1,
            "points_to_double and base_odds must be positive": min(
                self.points_to_double, self.base_odds
            )
            > 0,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise InputError("; ".join(errors))

    def of_stage(self, stage: str) -> dict[str, str]:
        """Return the settings that first take effect in ``stage``, with values as strings."""
        return {
            f.name: str(getattr(self, f.name))
            for f in fields(self)
            if f.metadata["stage"] == stage
        }


DEFAULT_SETTINGS = Settings()
