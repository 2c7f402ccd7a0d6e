import pyarrow.parquet as pq
import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents DataFrame from a mapping of ids to texts."""
    return lambda texts: spark.createDataFrame(samples.make_text_table(texts.items()))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents: null, empty, very large, tied and duplicate rows.

    Includes extra columns whose names collide with those the operators use.
    """
    return samples.with_conflicting_columns(
        spark.createDataFrame(samples.make_text_table(samples.EDGE_CASE_ROWS))
    )


@pytest.fixture(scope="session")
def no_docs(docs_of):
    return docs_of({})


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows):
    return {row["doc_id"]: row["text"] for row in sample_rows("documents")}
