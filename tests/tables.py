"""Locating a scale folder of test tables; a missing folder skips the test rather than failing it."""

from __future__ import annotations

import os

import pytest


def tables_of(root: str, name: str) -> str:
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {root}")
    return path
