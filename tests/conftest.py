from __future__ import annotations

import os
from pathlib import Path

import pytest

from scoreflow.session import start_session
from tests.brute_force import DataSet
from tests.builders import ServiceHarness
from tests.handmade import write_handmade_tables

HANDMADE = "handmade"

JAVA_OPTIONS = [
    # Turkish has different case mappings for I and i, which exposes locale-dependent code.
    "-Duser.language=tr",
    "-Duser.timezone=Europe/Berlin",
    # Test jobs are too short to benefit from the optimising JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
]


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default=f"{HANDMADE},sf0.01",
        help="comma-separated data sets for the job tests: 'handmade', folders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        names = metafunc.config.getoption("--data").split(",")
        metafunc.parametrize("data", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset and daylight saving expose any reliance on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
    }
    session = start_session("scoreflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def handmade(tmp_path_factory) -> DataSet:
    folder = tmp_path_factory.mktemp(HANDMADE)
    write_handmade_tables(folder)
    return DataSet(folder)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request) -> DataSet:
    if request.param == HANDMADE:
        return request.getfixturevalue(HANDMADE)
    return DataSet(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def rig(spark, tmp_path) -> ServiceHarness:
    return ServiceHarness(spark, tmp_path)
