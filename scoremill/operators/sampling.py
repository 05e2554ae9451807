"""Reproducible random samples, splits and folds of exact size.

Each application is assigned a hash of the seed, the sampling purpose and its key, which must be unique. Selecting k
rows means taking the k lowest hashes. Only the k-th hash has to be found; after that the selection is a plain column
expression. No rows are shuffled, and the result is independent of row order and cluster configuration.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when, xxhash64

from scoremill.functions.columns import column, event_flag, is_before
from scoremill.functions.formulas import to_exact_fraction, min_rows_for_share
from scoremill.operators.ordering import RankSearch
from scoremill.settings import DEFAULT_SETTINGS, SPLIT, TEST, TRAIN, Settings


def _seeded_key_hash(purpose: str, settings: Settings) -> Column:
    return xxhash64(lit(f"{purpose}:{settings.seed}"), column(settings.key))


def _lowest_hash_conditions(
    search: RankSearch,
    key_hash: Column,
    group: Column,
    quotas: Sequence[Mapping[int, int]],
) -> list[Column]:
    """Build one predicate per ``{group: k}`` mapping in ``quotas``, selecting the k lowest hashes of each group."""
    thresholds = search.values_at(
        {(value, size) for quota in quotas for value, size in quota.items() if size}
    )

    def build_condition(quota: Mapping[int, int]) -> Column:
        is_selected = lit(False)
        for value, size in quota.items():
            if size:
                is_selected |= (group == value) & (key_hash <= thresholds[value, size])
        return is_selected

    return [build_condition(quota) for quota in quotas]


def build_sample_filter(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Build a predicate that selects exactly ``sample_share`` of ``df``, rounding the row count half to even."""
    if settings.sample_share is None:
        return lit(True)
    key_hash = _seeded_key_hash("sample", settings)
    search = RankSearch(df, key_hash)
    quota = {
        group: round(to_exact_fraction(settings.sample_share) * size)
        for group, size in search.sizes.items()
    }
    return _lowest_hash_conditions(search, key_hash, lit(0), [quota])[0]


def allocate_test_counts(
    class_sizes: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate test rows to classes using the largest remainder method. Ties favour the lower label."""
    total = sum(class_sizes.values())
    test_size = min_rows_for_share(test_share, total)
    quotas = {label: test_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_size * class_sizes[label] % total), label),
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_by_label(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Column, dict[int, int]]:
    """Return a 'train'/'test' column for ``df``, stratified by label, and the number of test rows per class."""
    key_hash = _seeded_key_hash("split", settings)
    label = event_flag(settings.label)
    search = RankSearch(df, key_hash, label)
    quotas = allocate_test_counts(search.sizes, settings.test_share)
    [is_test] = _lowest_hash_conditions(search, key_hash, label, [quotas])
    return when(is_test, TEST).otherwise(TRAIN), quotas


def split_by_date(test_from: date, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return an out-of-time split column: 'train' for applications before ``test_from``, otherwise 'test'."""
    return when(is_before(settings.time_column, test_from), TRAIN).otherwise(TEST)


def sample_and_split(
    applications: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return the sampled applications, with a ``split`` of 'train' or 'test', and the unsampled applications.

    The sample filter depends only on the key. Spark pushes such a predicate down through joins on that key, so the
    history of unsampled applications is filtered out at scan time.
    """
    is_sampled = build_sample_filter(applications, settings)
    sample = applications.filter(is_sampled)
    split = (
        split_by_date(settings.test_from, settings)
        if settings.test_from
        else split_by_label(sample, settings)[0]
    )
    return sample.withColumn(SPLIT, split), applications.filter(~is_sampled)


def assign_folds(
    df: DataFrame, num_folds: int, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Assign stratified folds from 0 to ``num_folds - 1``. Within a class, fold sizes differ by at most one."""
    key_hash = _seeded_key_hash("fold", settings)
    label = event_flag(settings.label)
    search = RankSearch(df, key_hash, label)
    quotas = [
        {value: size * end // num_folds for value, size in search.sizes.items()}
        for end in range(1, num_folds)
    ]
    return sum(
        (
            (~cond).cast("int")
            for cond in _lowest_hash_conditions(search, key_hash, label, quotas)
        ),
        lit(0),
    )
