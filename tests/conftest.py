"""Session-scoped fixtures for Spark and the edge-case tables."""

import pytest

from depthline.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone to catch time-zone-dependent results."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the edge-case tables to a temporary folder and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
