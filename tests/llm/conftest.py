import pytest

from gridmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from gridmart.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def byte_tokenizer():
    return TokenizerFile.read(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return TokenizerFile.read(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return dict(sorted(docs.select("doc_id", "text").collect()))
