import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillbeat tests")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows as input tables in a new temporary directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def text_folder(tmp_path_factory):
    """Return a factory that writes each list of lines to its own text file in a new temporary directory."""

    def write_text_files(*files):
        text_dir = tmp_path_factory.mktemp("text")
        for index, lines in enumerate(files):
            (text_dir / f"part-{index}.txt").write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )
        return str(text_dir)

    return write_text_files


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
