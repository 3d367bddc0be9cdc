import os
import shutil
import tempfile

import pytest

from sellerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="sellerflow-tests-")
    session = build_session(
        "local[4]",
        "sellerflow-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()
    shutil.rmtree(work, ignore_errors=True)
