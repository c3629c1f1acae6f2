import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that splits even small tables into many partitions and Arrow batches, with auto-broadcast off."""
    session = spark.newSession()
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    return session
