"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from scoremill.session import CHECKPOINT_DIR_KEY, build_session
from tests import portfolios


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides session config, and restore the original values after the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


def get_test_data_path(scale):
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(folder) / scale)


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the path to a dataset of about 500 typical applications."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def ordinary_dir():
    """Return the path to a dataset of about 5,000 typical applications."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    return portfolios.write(
        portfolios.awkward(tiny_dir),
        tmp_path_factory.mktemp("awkward [a,b] "),
        files_per_table=3,
    )


@pytest.fixture(scope="session")
def one_class_dir(tiny_dir, tmp_path_factory):
    return portfolios.write(
        portfolios.one_class(tiny_dir), tmp_path_factory.mktemp("one-class")
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return portfolios.write(
        portfolios.empty(tiny_dir), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session", params=["ordinary", "awkward"])
def data_dir(request):
    """Parametrize over the datasets that a scorecard can be trained on."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session", params=["ordinary", "awkward", "one_class", "empty"])
def any_dir(request):
    """Parametrize over all datasets, including the single-class (no loan defaults) and empty ones."""
    return request.getfixturevalue(f"{request.param}_dir")
