"""Where a job keeps what it writes: checkpoints, scratch relations and warehouse tables.

Every location is derived from the session's own settings, so the same code runs on a laptop
and on a cluster whose shared storage is named in ``spark.checkpoint.dir`` and
``spark.sql.warehouse.dir``. Only when ``spark.checkpoint.dir`` is unset does a job pick a
folder of its own, under the warehouse folder.
Nothing here changes the session's settings.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


_own_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate results.

    ``spark.checkpoint.dir`` when the session names one. Otherwise a folder of the application's
    own under the warehouse folder, which the executors share.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root
    app = spark.conf.get("spark.app.id", "")
    if app not in _own_roots:
        _own_roots[app] = f"{warehouse_root(spark)}/_checkpoints/{uuid.uuid4().hex}"
    return _own_roots[app]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, under which external tables and the raw zone live."""
    return spark.conf.get(WAREHOUSE_CONF).rstrip("/")


def external_location(spark: SparkSession, database: str, table: str) -> str:
    """Default folder of an external warehouse table."""
    return f"{warehouse_root(spark)}/external/{database}/{table}"


def raw_zone_root(spark: SparkSession) -> str:
    """Default folder of the raw zone, where unchanged copies of the inputs are staged."""
    return f"{warehouse_root(spark)}/raw"


def run_concurrently(tasks: Sequence[Callable[[], T]], max_workers: int | None = None) -> list[T]:
    """Run independent Spark actions from several driver threads; results in task order.

    Each task submits its own jobs, and Spark's scheduler runs the tasks of all of them on the
    same executors, so small loads do not wait for each other. The first error is raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
