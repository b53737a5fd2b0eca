"""Where the test tables are."""

from __future__ import annotations

import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (required, no default)."""
    return os.environ["TEST_DATA_DIR"]
