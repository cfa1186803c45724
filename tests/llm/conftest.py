import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Documents with odd rows: null, blank, one word, repeats, and a column named like an output."""

    def make(rows):
        return spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)], "doc_id long, text string, score string")

    return make
