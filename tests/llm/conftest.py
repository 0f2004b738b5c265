"""Helpers for the tests of the corpus operators."""

from __future__ import annotations

import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture
def words():
    """The words of a text as plain Python finds them."""
    return lambda text: WORD.findall(text or "")
