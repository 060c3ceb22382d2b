import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from builders import data_root
from diamondcast.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("diamondcast-tests", cores=4, **{"spark.sql.shuffle.partitions": "8"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
