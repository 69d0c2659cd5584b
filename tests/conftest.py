import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from musicmart.jobs import JOBS
from musicmart.session import build_session
from tests.awkward_feeds import write_edge_case_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Reduce overhead, since the tests run thousands of tiny tasks on a local disk.
            "spark.buffer.pageSize": "1m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_feeds(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_feeds(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_feeds(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_feeds(data_dir):
    if not (data_dir / "odd").exists():
        pytest.skip(
            "The sample feeds come without their copy that has nulls and repeats."
        )
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory):
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["medium_feeds", "awkward_feeds"])
def feeds(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def start_jobs(request, spark):
    """Run the jobs for the module's selected tests concurrently, since a single small job leaves cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)

    def run_job(name, session, folder):
        return JOBS[name](session, folder).toArrow()

    yield lambda folder, session=spark: {
        name: pool.submit(run_job, name, session, folder) for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df, run=False):
        if run:
            df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return explain
