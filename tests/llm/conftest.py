"""Tokenizer fixtures and Hypothesis settings for the corpus tests."""

import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from sessionscore.llm.byte_bpe import tokenizer_path
from sessionscore.llm.queries import BYTE_BPE_FILE

# Disable timing checks, since Spark's load on the machine makes per-example timings unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def bpe_file():
    return tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library_ids(bpe_file):
    """Return a function that encodes a full text to token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(bpe_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
