"""Threshold overrides that let small corpora exercise the large-scale code paths."""

import pytest

from swapflow.llm import (
    arrays,
    lines,
    near_duplicates,
    ngram_scoring,
    shared_keys,
    tiles,
    token_files,
    tokenizing,
)
from swapflow.operators import lookup


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    if request.param == "usual limits":
        return
    for module, name, limit in [
        (lookup, "BROADCAST_LIMIT_BYTES", 0),
        (lookup, "ROWS_PER_SALT", 50),
        (arrays, "BLOCK_BYTES", 2000),
        (shared_keys, "HOT_KEY_ROWS", 10),
        (shared_keys, "SAMPLE_EVERY", 2),
        (tiles, "TILE_ROWS", 8),
        (near_duplicates, "WAVE_GROWTH", 4),
        (lines, "RARITY_CELLS", 64),
        (lines, "CROWDED_LINES", 20),
        (lines, "CROWD_SAMPLE_EVERY", 2),
        (ngram_scoring, "TOKENS_PER_RANGE", 3000),
        (token_files, "SEQUENCES_PER_BATCH", 3),
        (tokenizing, "REMEMBERED_WORDS", 100),
    ]:
        monkeypatch.setattr(module, name, limit)
