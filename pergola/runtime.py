"""Utilities for checkpointing, scratch storage, concurrent Spark actions and temporary session config."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_settings_lock = threading.Lock()

# Maps (session, config key) to the original value (keyed by None), followed by each active override.
_active_config_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory on shared storage, setting it up if needed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                SHARED_DIR_CONFIG_KEY, None
            ) or _get_local_shared_dir(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def _get_local_shared_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="pergola-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before expensive per-row work.

    A scan that already has enough partitions is returned unchanged, so large inputs are never
    shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions, up to ``at_once`` at a time (default: all), and return results in order."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session config for the duration of a ``with`` block.

    Overrides from different threads may overlap in any order; the original value is restored when the last exits.
    """
    token = object()
    with _settings_lock:
        for key, value in settings.items():
            _active_config_overrides.setdefault(
                (spark, key), {None: spark.conf.get(key, None)}
            )[token] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                overrides = _active_config_overrides[spark, key]
                del overrides[token]
                *previous_values, value = overrides.values()
                if not previous_values:
                    del _active_config_overrides[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
