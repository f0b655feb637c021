"""DataFrame fixtures shared across the operator tests."""

import pytest
from pyspark.sql.functions import lit

from snapwake.llm.jobs import read_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_evidence _fault _fields _host _host_key _part _plan _plan_key _stays copies count doc good"
    " group kept key language length n_chars n_shingles n_tokens n_words node others rate rating"
    " score segments set size start state symbol value weight a.b"
).split()


@pytest.fixture(scope="session")
def with_clashes():
    """Return a function that adds string columns whose names could collide with an operator's."""
    return lambda df: df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def odd_docs(table, with_clashes):
    return with_clashes(table(DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def given(spark, data_dir):
    """Return a function that reads a table from the test dataset by name."""
    return lambda name: read_table(spark, data_dir, name)
