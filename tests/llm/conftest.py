import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from pagesift.llm.queries import TOKENIZER_FILE, load_production_codec


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def codec():
    return load_production_codec()


@pytest.fixture(scope="session")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
