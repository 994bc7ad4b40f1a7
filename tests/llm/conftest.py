import pytest


@pytest.fixture(scope="module")
def tokenizer_dir():
    import os

    return os.environ["TOKENIZER_DIR"]
