"""Where the tables for the tests lie."""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1 and odd", 2)
    return root.rstrip("/")
