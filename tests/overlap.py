"""Run slow parametrised test cases concurrently. On small data, query planning dominates Spark's runtime."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_CONCURRENT_CASES = 5


def start_cases(request: pytest.FixtureRequest, run: Callable) -> Iterator[Callable]:
    """Submit `run(**params)` to a thread pool for every selected test that uses the calling module-scoped fixture.

    Yields a function that takes the same parameters, waits for that case, and returns its result or raises its error.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CASES)
    futures: dict[frozenset, Future] = {
        frozenset(params.items()): pool.submit(run, **params) for params in cases
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)
