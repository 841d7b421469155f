import pytest

from tests.support import override_spark_conf


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
