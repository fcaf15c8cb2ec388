import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support.builders import SAMPLE_DISTRICTS, features
from wardmark import tuning
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.session import build_session, overridden
from wardmark.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("spark")


@pytest.fixture(scope="session")
def spark(spark_folder):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, too short to amortise the cost of the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_folder / "warehouse"),
            "spark.local.dir": str(spark_folder / "local"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(spark_folder / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def town(spark):
    return features(spark, SAMPLE_DISTRICTS)


@pytest.fixture(scope="session")
def town_index(town):
    return PolygonIndex.build(town).materialized()


@pytest.fixture(scope="session")
def cd_index(town):
    return PolygonIndex.build(town.filter("type = 'CD'")).materialized()


@pytest.fixture
def override(spark):
    """Override Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overridden(spark, {key: value}))


@pytest.fixture
def as_if_large(override):
    """Force large-input query plans on small inputs by disabling broadcasts and lowering the hot-key threshold."""
    override(tuning.BROADCAST_BYTES.setting, 0)
    override(tuning.SMALL_INPUT_BYTES.setting, 0)
    override(tuning.HOT_KEY_ROWS.setting, 3)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def uncoalesced(override):
    """Disable AQE partition coalescing, which would merge small test data into a single shuffle partition."""
    override("spark.sql.adaptive.coalescePartitions.enabled", False)
