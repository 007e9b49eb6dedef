"""Run independent checks concurrently, since planning and scheduling dominate Spark's runtime on small data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(function: Callable, arguments: Iterable) -> list:
    """Map ``function`` over ``arguments`` in a thread pool, preserving order and raising the first error."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return list(pool.map(function, arguments))
