import os

import pytest

from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def tiny(request) -> str:
    """The smallest tables, and their copy with odd rows."""
    return os.path.join(data_root(), request.param)
