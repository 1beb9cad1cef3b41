from collections.abc import Callable

import pytest


@pytest.fixture
def no_broadcasts(set_conf: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins to exercise the code paths used for large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def tiny_batches(set_conf: Callable[[str, object], None]) -> None:
    """Make small inputs span multiple partitions, each with multiple Arrow batches."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
