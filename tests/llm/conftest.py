import os

import pytest

from pathcredit.operators.skew import HOT_KEY_ROWS
from pathcredit.session import settings


@pytest.fixture(autouse=True)
def few_partitions(two_partitions):
    """Use two shuffle partitions, because the corpus jobs have many short stages."""


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def every_repeat_is_hot(spark):
    """Lower the hot-key threshold so that a tiny table's most frequent keys get skew handling."""
    with settings(spark, {HOT_KEY_ROWS: "2"}):
        yield
