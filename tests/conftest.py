from __future__ import annotations

import pytest

from ledgerline.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="ledgerline-tests")
    shared_dir(session)
    yield session
