"""Helpers for measuring Python memory allocation in Spark tasks."""

import inspect
import tempfile
import tracemalloc
from collections.abc import Callable
from functools import wraps
from pathlib import Path
from types import ModuleType

import pyarrow as pa


def trace_tasks(
    monkeypatch, target_class: type, method: str, trace_dir: Path
) -> Callable[[], int]:
    """Trace UDFs passed to ``target_class.method`` and return a getter for peak bytes."""
    original = getattr(target_class, method)

    def start_tracing():
        # Arrow imports pandas on a worker's first conversion; warm up to exclude that memory.
        pa.array([0])
        tracemalloc.start()

    def record_peak():
        with tempfile.NamedTemporaryFile(
            "w", suffix=".peak", dir=trace_dir, delete=False
        ) as peak_file:
            peak_file.write(str(tracemalloc.get_traced_memory()[1]))
        tracemalloc.stop()

    def with_tracing(self, func, schema):
        def iterator_wrapper(batches):
            start_tracing()
            yield from func(batches)
            record_peak()

        def cogroup_wrapper(left, right):
            start_tracing()
            result = func(left, right)
            record_peak()
            return result

        wrapper = (
            iterator_wrapper if inspect.isgeneratorfunction(func) else cogroup_wrapper
        )
        return original(self, wraps(func)(wrapper), schema)

    monkeypatch.setattr(target_class, method, with_tracing)
    return lambda: max(
        int(peak_file.read_text()) for peak_file in trace_dir.glob("*.peak")
    )


def trace_calls(
    monkeypatch, module: ModuleType, name: str, trace_dir: Path
) -> Callable[[], int]:
    """Trace calls to ``module.name`` within tasks and return a getter for peak bytes."""
    original = getattr(module, name)

    def wrapper(*args):
        pa.array([0])
        tracemalloc.start()
        result = original(*args)
        with tempfile.NamedTemporaryFile(
            "w", suffix=".peak", dir=trace_dir, delete=False
        ) as peak_file:
            peak_file.write(str(tracemalloc.get_traced_memory()[1]))
        tracemalloc.stop()
        return result

    monkeypatch.setattr(module, name, wrapper)
    return lambda: max(
        int(peak_file.read_text()) for peak_file in trace_dir.glob("*.peak")
    )
