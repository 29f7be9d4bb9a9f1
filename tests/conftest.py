import os
from contextlib import contextmanager

import pytest

from lintel.models.training_set import PRICE, TIER
from lintel.models.tuning import TunedModel
from lintel.queries.study import QueryContext
from lintel.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lintel-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def study(spark, tables) -> QueryContext:
    """Return a query context shared by read-only tests, so that features and models are fitted only once."""
    return QueryContext(spark, tables)


@pytest.fixture
def setting(spark):
    """Return a context manager that overrides a Spark config, usually to force the code path for very large tables."""

    @contextmanager
    def override_conf(key: str, value: object):
        spark.conf.set(key, str(value))
        try:
            yield
        finally:
            spark.conf.unset(key)

    return override_conf


@pytest.fixture(scope="session")
def price_models(study) -> dict[str, TunedModel]:
    return {model.name: model for model in study.tuned_models(PRICE, None)}


@pytest.fixture(scope="session")
def tier_models(study) -> dict[str, TunedModel]:
    return {model.name: model for model in study.tuned_models(TIER, None)}
