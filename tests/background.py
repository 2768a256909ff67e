"""Run the checks of a parametrized test concurrently, since a single check leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of the selected tests that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in dependent_tests))


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` for each selected name and return the futures by name; ``result()`` re-raises any failure."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in selected_names(request)}
