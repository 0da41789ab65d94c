"""The tokenizer folder comes from the TOKENIZER_DIR environment variable."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def ranks() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")
