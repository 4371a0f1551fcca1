import pytest

from logrules.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("logrules-tests", master="local[8]", shuffle_partitions=8,
                            extra={"spark.sql.execution.arrow.pyspark.enabled": "true",
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
