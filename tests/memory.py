"""Test helper for measuring peak memory usage."""

import tracemalloc
from collections.abc import Callable


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
