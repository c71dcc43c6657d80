import os

import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import TABLE_SETS
from tripyard.session import build_session
from tripyard.sinks.lake import scratch_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone that observes DST to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the test data directories: provided datasets by scale factor, plus generated edge-case and empty ones."""
    provided_dirs = {
        scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {
        **provided_dirs,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=TABLE_SETS)
def data_dir(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def lake(spark):
    return scratch_lake(spark)


@pytest.fixture
def statements(spark, monkeypatch) -> list[str]:
    """Record the DDL statements that the test executes through ``spark.sql``."""
    ddl_statements, original_sql = [], spark.sql

    def sql_spy(statement: str, *args, **kwargs):
        if statement.startswith(("CREATE", "ALTER", "DROP")):
            ddl_statements.append(statement)
        return original_sql(statement, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", sql_spy)
    return ddl_statements
