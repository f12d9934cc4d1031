from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from emberfit.models import blocks
from tests import odd_inputs
from tests.helpers import create_local_session, read_input, write_input


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def fail_first_attempts(monkeypatch):
    """Once called, make one task per training pass fail after finishing its work, forcing a retry."""

    def inject_failures() -> None:
        original_unpack = blocks._unpacked

        def unpack_then_fail(batches, record):
            yield from original_unpack(batches, record)
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                raise RuntimeError("made-up loss of a task")

        monkeypatch.setattr(blocks, "_unpacked", unpack_then_fail)

    return inject_failures


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Input directory with enough rows to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Input directory large enough to test bounds that need at least several thousand images."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """Input directory with the tiny dataset plus hand-written edge-case rows."""
    input_dir = tmp_path_factory.mktemp("odd-inputs")
    for name in odd_inputs.TABLES:
        write_input(
            input_dir,
            name,
            odd_inputs.with_edge_case_rows(name, read_input(tiny_dir, name)),
        )
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    """Input directory in which every table except ``network_weights`` is empty."""
    input_dir = tmp_path_factory.mktemp("empty-inputs")
    for name in odd_inputs.TABLES:
        table = read_input(tiny_dir, name)
        write_input(
            input_dir, name, table if name == "network_weights" else table.slice(0, 0)
        )
    return str(input_dir)
