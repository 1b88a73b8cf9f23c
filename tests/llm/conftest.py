"""Workers find the package wherever the tests are started from."""

from __future__ import annotations

import pytest

from schemescope.llm.workers import use_package


@pytest.fixture(autouse=True)
def _package(spark):
    use_package(spark)
