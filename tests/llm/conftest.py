"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from delaylake.session import derive_session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with auto-broadcast joins disabled and small Arrow batches to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    return derive_session(spark, settings)


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")
