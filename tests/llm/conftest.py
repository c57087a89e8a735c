from functools import cache

import pytest
from tokenizers import Tokenizer

from farelake.llm.batches import BATCH_BYTES_CONFIG_KEY
from farelake.llm.vocabulary import resolve_tokenizer_path
from farelake.session import settings


@pytest.fixture(scope="session")
def library_encoding():
    """Return a reference function that encodes a full text with the tokenizers library."""

    @cache
    def load_tokenizer(name: str) -> Tokenizer:
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        tokenizer.encode_special_tokens = True
        return tokenizer

    return lambda name, text: load_tokenizer(name).encode(
        text or "", add_special_tokens=False
    )


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing and use small batches to simulate a large dataset."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        BATCH_BYTES_CONFIG_KEY: "3000",
    }
    with settings(spark, conf):
        yield
