from __future__ import annotations

import pytest

from parcelwise.llm.pseudonyms import SECRET_SETTING


@pytest.fixture(scope="session")
def secret(spark) -> str:
    spark.conf.set(SECRET_SETTING, "made up for the test")
    return spark.conf.get(SECRET_SETTING)
