import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from backcast.session import build_session

DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("piece", StringType())])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "corpus-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def docs_of(spark):
    """A documents table from texts; doc_id counts from 0, and one extra column clashes with result names."""
    return lambda texts: spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
