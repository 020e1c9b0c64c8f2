import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scorebook-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("scorebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.scorebook.outputDir", f"{scratch}/out")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    elif not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="scorebook-run-")


def lines_df(spark, files: dict[str, list[str]], modified="2020-01-01 00:00:00"):
    """Landed lines for in-test event files: {source_file: [line, ...]} numbered from 1."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    from pyspark.sql import functions as F

    return df.withColumn("file_modified", F.lit(modified).cast("timestamp"))
