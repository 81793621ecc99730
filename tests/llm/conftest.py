import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch):
    """Disable broadcast joins to exercise the code path used when both sides are large."""
    monkeypatch.setattr("refreshops.llm.tables.BROADCAST_BYTES", -1)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def corpus_dir(request, data_root) -> str:
    """Parametrize over the sample corpus and, if present, its variant with nulls and duplicates."""
    if not (data_root / request.param).exists():
        pytest.skip(f"no tables in {request.param}")
    return str(data_root / request.param)
