"""Run parametrized test cases concurrently. On small tables, Spark's time goes mostly to single-threaded planning."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` for every selected test that uses the calling module-scoped fixture.

    Each case receives its own Spark session and the test's parameters. Yields a function that takes
    those parameters, waits for the case to finish, and returns its result or re-raises its exception.
    """
    spark = request.getfixturevalue("spark")
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(7) as pool:
        futures = {
            frozenset(case.items()): pool.submit(run_case, spark.newSession(), **case)
            for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)
