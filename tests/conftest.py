"""Shared fixtures for the Spark session and the marketplace test datasets."""

import pytest
from hypothesis import settings

from cartlake.operators import sketches
from cartlake.session import overridden, start_session
from tests.marketplace import generate_edge_case_marketplace
from tests.support import (
    LARGE_INPUT_SETTINGS,
    MARKETPLACES,
    get_dataset_path,
    write_sources,
)

# Disable deadlines: lazy imports slow the first example, and any may compete with Spark for CPU.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, which are faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": (
                f"-Dderby.system.home={base_dir} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def many_sections(monkeypatch):
    """Force the two-stage sketch merge used for terabyte-scale inputs."""
    monkeypatch.setattr(sketches, "SECTION_BYTES", 1_000)


@pytest.fixture(scope="session")
def sample_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_marketplace()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=MARKETPLACES)
def source_dir(request):
    """Parametrize over the marketplace datasets; the edge-case one uses large-input settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
