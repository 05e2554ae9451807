"""Brute-force, single-machine reference implementations of the training algorithms.

These are independent of the library's implementations. Features are pandas Series and labels are NumPy arrays.
"""

import math
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pandas as pd

from scoremill.queries import common_sql
from tests.helpers import plain_sql

FORM_FEATURES = list(common_sql.FORM_COLUMN_TYPES)
HISTORY_FEATURES = common_sql.ALL_NUMERIC_FEATURES[
    len(common_sql.FORM_NUMERIC_FEATURES) :
]
FEATURES = FORM_FEATURES + HISTORY_FEATURES


@cache
def feature_table(folder, source=common_sql.CLEAN_APPLICATIONS):
    """Return the feature table indexed by key, with history features rounded as they are for binning."""
    round_exprs = ", ".join(
        f"round({name}::DOUBLE::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE AS {name}"
        for name in HISTORY_FEATURES
    )
    features_sql = common_sql.join_history_sql(source)
    table = plain_sql(
        folder,
        f"SELECT * REPLACE ({round_exprs}) FROM {features_sql} ORDER BY sk_id_curr",
    )
    return table.to_pandas().set_index("sk_id_curr")


@cache
def saved_buckets(folder):
    """Return the feature table's buckets under the saved binning rules, in the same row order."""
    long_table = plain_sql(
        folder,
        f"FROM {common_sql.buckets(common_sql.FEATURES, 'sk_id_curr', common_sql.ALL_NUMERIC_FEATURES)}",
    )
    return (
        long_table.to_pandas()
        .pivot(index="sk_id_curr", columns="feature", values="bucket")
        .sort_index()[FEATURES]
    )


def find_tree_cuts(values, labels, max_leaves, min_leaf_size):
    """Return the cut points of a best-first Gini tree, trying every cut of every interval at each step."""
    not_null = ~np.isnan(values)
    order = np.argsort(values[not_null])
    x = values[not_null][order]
    cum_events = [0, *np.cumsum(labels[not_null][order]).tolist()]

    def compute_impurity(start, end):
        n_events = cum_events[end] - cum_events[start]
        return Fraction(2 * n_events * (end - start - n_events), end - start)

    @cache
    def find_best_cut(start, end):
        candidates = (
            i
            for i in range(start + min_leaf_size, end - min_leaf_size + 1)
            if x[i - 1] < x[i]
        )
        gains = (
            (
                compute_impurity(start, end)
                - compute_impurity(start, i)
                - compute_impurity(i, end),
                -i,
            )
            for i in candidates
        )
        return max(gains, default=(0, 0))

    edges = [0, len(x)]
    while len(edges) <= max_leaves:
        gain, negated_index = max(
            find_best_cut(*interval) for interval in pairwise(edges)
        )
        if gain <= 0:
            break
        edges = sorted([*edges, -negated_index])
    return [float(x[i - 1] + x[i]) / 2 for i in edges[1:-1]]


@cache
def _enumerate_edges(prebins, cuts):
    return np.array(
        [
            (0, *inner_edges, prebins)
            for inner_edges in combinations(range(1, prebins), cuts)
        ]
    )


def find_best_merge(n, events, max_buckets=5, min_share=Fraction(1, 20)):
    """Search all merges of adjacent prebins and return the prebin indices at which the best one starts new buckets."""
    cum_rows = np.cumsum([0, *n])
    cum_events = np.cumsum([0, *events])
    candidates = []
    for n_cuts in range(min(max_buckets, len(n))):
        edges = _enumerate_edges(len(n), n_cuts)
        n_rows = np.diff(cum_rows[edges])
        n_events = np.diff(cum_events[edges])
        trend = n_events[:, 1:] * n_rows[:, :-1] - n_events[:, :-1] * n_rows[:, 1:]
        meets_min_share = (
            n_rows * min_share.denominator >= cum_rows[-1] * min_share.numerator
        )
        is_valid = (meets_min_share & (n_events > 0) & (n_events < n_rows)).all(1) & (
            (trend >= 0).all(1) | (trend <= 0).all(1)
        )
        if is_valid.any():
            good_share = (n_rows - n_events)[is_valid] / (cum_rows[-1] - cum_events[-1])
            bad_share = n_events[is_valid] / cum_events[-1]
            candidates += zip(
                ((good_share - bad_share) * np.log(good_share / bad_share)).sum(1),
                edges[is_valid, 1:-1].tolist(),
                strict=True,
            )
    best_iv = max((iv for iv, _ in candidates), default=0)
    return min(
        (cuts for iv, cuts in candidates if iv >= best_iv - 1e-12),
        key=lambda c: (len(c), c),
        default=[],
    )


def assign_intervals(values, cuts):
    """Return the interval index of each value, or -1 for NaN."""
    return np.where(
        np.isnan(values),
        -1,
        sum((values >= cut for cut in cuts), np.zeros(len(values), int)),
    )


def count_by_code(codes, labels):
    """Return ``{code: (rows, events)}`` in ascending order of code."""
    return {
        int(code): (int((codes == code).sum()), int(labels[codes == code].sum()))
        for code in np.unique(codes)
    }


class NumericBins:
    def __init__(self, column, labels):
        values = column.to_numpy(float)
        self.precuts = find_tree_cuts(
            values, labels, 40, math.ceil(Fraction(len(values), 1000))
        )
        self.prebins = count_by_code(assign_intervals(values, self.precuts), labels)
        non_null_counts = [
            counts for prebin, counts in self.prebins.items() if prebin >= 0
        ]
        bucket_starts = find_best_merge(
            [n for n, _ in non_null_counts], [events for _, events in non_null_counts]
        )
        self.cuts = [self.precuts[start - 1] for start in bucket_starts]

    def buckets(self, column):
        return assign_intervals(column.to_numpy(float), self.cuts)


class CategoricalBins:
    def __init__(self, column, labels):
        counts = Counter(column.dropna())
        frequent_categories = [
            category for category, n in counts.items() if 50 * n >= counts.total()
        ]
        self.categories = dict(
            enumerate(
                sorted(
                    frequent_categories,
                    key=lambda category: (-counts[category], category.encode()),
                )
            )
        )
        self.prebins = count_by_code(self._prebins_of(column), labels)
        event_rates = {
            prebin: Fraction(events, n)
            for prebin, (n, events) in self.prebins.items()
            if prebin != -1
        }
        order = sorted(event_rates, key=lambda prebin: (event_rates[prebin], prebin))
        bucket_starts = find_best_merge(
            *([self.prebins[prebin][field] for prebin in order] for field in (0, 1))
        )
        self.bucket_of = {-1: -1, -2: -2} | {
            p: sum(start <= i for start in bucket_starts) for i, p in enumerate(order)
        }

    def _prebins_of(self, column):
        prebin_by_category = {None: -1} | {
            category: prebin for prebin, category in self.categories.items()
        }
        return np.array([prebin_by_category.get(category, -2) for category in column])

    def buckets(self, column):
        return np.array([self.bucket_of[prebin] for prebin in self._prebins_of(column)])


@cache
def learn_bins(folder, keys=None):
    """Fit bins for every feature, using all rows or only those with the given keys."""
    table = feature_table(folder)
    return fit_bins(table if keys is None else table[table.index.isin(keys)])


def fit_bins(train):
    bin_classes = {
        name: (
            CategoricalBins
            if name in common_sql.FORM_CATEGORICAL_FEATURES
            else NumericBins
        )
        for name in FEATURES
    }
    return {
        name: bin_class(train[name], train.target.to_numpy())
        for name, bin_class in bin_classes.items()
    }


def bucketed(table, fitted_bins):
    return pd.DataFrame(
        {name: bins.buckets(table[name]) for name, bins in fitted_bins.items()},
        table.index,
    )


def bucketize_features(folder, keys=None):
    """Bucketize all rows of the feature table using the bins from ``learn_bins``."""
    return bucketed(feature_table(folder), learn_bins(folder, keys))


def fit_logistic_regression(inputs, labels, penalty=1.0):
    """Return coefficients (intercept first) and standard errors, fitted by a fixed number of Newton steps from zero."""
    x = np.column_stack([np.ones(len(labels)), inputs])
    coefs = np.zeros(x.shape[1])
    ridge = penalty * np.diag(np.arange(x.shape[1]) > 0)
    for step in range(80):
        p = 1 / (1 + np.exp(-x @ coefs))
        hessian = x.T @ (x * (p * (1 - p))[:, None])
        coefs -= min(1, (step + 1) / 20) * np.linalg.solve(
            hessian + ridge, x.T @ (p - labels) + ridge @ coefs
        )
    is_rank_deficient = np.linalg.matrix_rank(x) < x.shape[1]
    return coefs, (
        None if is_rank_deficient else np.sqrt(np.diag(np.linalg.inv(hessian)))
    )


def compute_pairwise_auc(scores, labels):
    """Compute the AUC by comparing every event with every non-event."""
    differences = scores[labels == 1, None] - scores[None, labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def log_loss(margins, labels):
    return float(np.mean(np.log1p(np.exp(np.where(labels == 1, -margins, margins)))))


class Study:
    """WoE encoding, feature selection and model fitting on the ``train`` rows of a bucketed table."""

    def __init__(self, buckets, labels, train=None):
        self.labels = np.asarray(labels)
        self.train = np.ones(len(buckets), bool) if train is None else np.asarray(train)
        train_labels = self.labels[self.train]
        self.counts = {
            name: count_by_code(buckets[name].to_numpy()[self.train], train_labels)
            for name in buckets
        }
        self.woe = {name: {} for name in buckets}
        self.iv = dict.fromkeys(buckets, 0.0)
        for name, counts in self.counts.items():
            for bucket, (n, events) in counts.items():
                good_share = (n - events + 1e-4) / ((train_labels == 0).sum() + 2e-4)
                bad_share = (events + 1e-4) / (train_labels.sum() + 2e-4)
                self.woe[name][bucket] = math.log(good_share / bad_share)
                self.iv[name] += float(good_share - bad_share) * math.log(
                    good_share / bad_share
                )
        self.encoded = pd.DataFrame(
            {name: buckets[name].map(self.woe[name]).fillna(0.0) for name in buckets}
        )
        self.correlation = self.encoded[self.train].corr()

    def informative(self, iv_threshold=0.05):
        return [name for name, iv in self.iv.items() if iv > iv_threshold]

    def rivals(self, iv_threshold=0.05, max_correlation=0.6):
        """Map each informative feature to the first previously selected feature it is too correlated with, or None."""
        correlated_with = {}
        for name in self.informative(iv_threshold):
            selected = [
                feature
                for feature, conflict in correlated_with.items()
                if conflict is None
            ]
            correlated_with[name] = next(
                (
                    feature
                    for feature in selected
                    if abs(self.correlation[name][feature]) > max_correlation
                ),
                None,
            )
        return correlated_with

    def kept(self, iv_threshold=0.05, max_correlation=0.6):
        return [
            name
            for name, conflict in self.rivals(iv_threshold, max_correlation).items()
            if conflict is None
        ]

    def fit(self, features=None, penalty=1.0):
        return Model(self, self.kept() if features is None else features, penalty)

    def final(self, features=None):
        initial_model = self.fit(features)
        return self.fit(
            [
                name
                for name in initial_model.names
                if (initial_model.p_value[name] or 0) <= 0.05
            ]
        )


class Model:
    def __init__(self, study, features, penalty):
        inputs = study.encoded[features].to_numpy()
        terms = ["const", *features]
        coefs, std_errors = fit_logistic_regression(
            inputs[study.train], study.labels[study.train], penalty
        )
        self.study = study
        self.names = features
        self.coef = dict(zip(terms, coefs.tolist(), strict=True))
        self.margins = np.round(coefs[0] + (inputs * coefs[1:]).sum(axis=1), 9)
        self.probabilities = 1 / (1 + np.exp(-self.margins))
        self.std_err = self.z = self.p_value = dict.fromkeys(terms)
        if std_errors is not None:
            self.std_err = dict(zip(terms, std_errors.tolist(), strict=True))
            self.z = {term: self.coef[term] / self.std_err[term] for term in terms}
            self.p_value = {
                term: math.erfc(abs(z) / math.sqrt(2)) for term, z in self.z.items()
            }

    def auc(self, row_mask):
        return compute_pairwise_auc(self.margins[row_mask], self.study.labels[row_mask])

    def points_rows(self):
        """Yield ``feature, bucket, n, events, woe, coef, points``, followed by train/test AUC and train/test Gini."""
        study = self.study
        intercept = self.coef["const"]
        n_features = len(self.names)
        aucs = self.auc(study.train), self.auc(~study.train)
        metrics = *aucs, *(None if auc is None else 2 * auc - 1 for auc in aucs)
        yield "const", 0, int(study.train.sum()), int(
            study.labels[study.train].sum()
        ), 0.0, intercept, 0, *metrics
        for name in self.names:
            for bucket, woe in study.woe[name].items():
                points = round(
                    100 / n_features
                    - 20
                    / math.log(2)
                    * (self.coef[name] * woe + intercept / n_features)
                )
                yield name, bucket, *study.counts[name][bucket], woe, self.coef[
                    name
                ], points, *metrics


def build_form_study(folder, train=None):
    """Build a ``Study`` of the application form features using the saved binning rules."""
    return Study(
        saved_buckets(folder)[FORM_FEATURES], feature_table(folder).target, train
    )


def is_before_split_date(folder):
    """Return a boolean mask of the rows before the out-of-time split date."""
    return (feature_table(folder).applied_at < "2024-07-01").to_numpy()
