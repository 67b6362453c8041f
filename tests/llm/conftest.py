import pytest


@pytest.fixture(autouse=True)
def several_tasks(configure):
    """Force multiple shuffle partitions, even for tiny inputs, to test correctness across tasks."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
