from __future__ import annotations

import pytest

from kickstand.sources.landing import Landing
from kickstand.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_data, write_empty_data
from tests.support import data_dir, local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    """Return the local directory backing the `landing` fixture."""
    return tmp_path / "landing area"


@pytest.fixture
def landing(spark, inbox):
    return Landing(spark, str(inbox))


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_empty_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def any_data(request, awkward_data):
    return awkward_data if request.param == "awkward" else data_dir("sf0.01")
