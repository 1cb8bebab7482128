"""Locate the generated test data directories."""

import os
from pathlib import Path

import pytest


def get_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
