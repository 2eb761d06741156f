"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickrank.llm.corpus import BROADCAST_ROWS_SETTING
from clickrank.llm.queries import default_tokenizer
from clickrank.operators.skew import HOT_ROWS_SETTING


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """A session that simulates a large corpus: no broadcast joins, a 20-row hot-key threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "-1")
    session.conf.set(HOT_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tiny_texts(tiny_dir):
    """The smallest sample corpus as {doc_id: text}."""
    rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="session")
def bpe():
    return default_tokenizer()


@pytest.fixture(scope="session")
def tokenizer(bpe):
    return Tokenizer.from_str(bpe.definition)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """A function that encodes a whole text to token ids with the reference tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
