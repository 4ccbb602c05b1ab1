"""Run parametrized test cases concurrently, since a single case leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest


def run_checks_in_background(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable]:
    """Run ``check`` in a thread pool for every selected test that uses the calling fixture.

    Each check receives its test's parameters. Yields a function that takes the same parameters,
    waits for the matching check and re-raises any exception from it.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
