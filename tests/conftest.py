import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of one scale of the tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from civitas.session import build_session

    scratch = tempfile.mkdtemp(prefix="civitas-test-")
    extra = {"spark.default.parallelism": "4"}
    spark = build_session("civitas-tests", master="local[4]", shuffle_partitions=4, extra=extra)
    spark.sparkContext.setLogLevel("ERROR")
    # Jobs write below the shared folder; tests give them one when unset.
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", scratch)
    yield spark


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
