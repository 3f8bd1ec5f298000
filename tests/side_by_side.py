"""Helpers for running test cases concurrently, since small Spark jobs leave most cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor


def run_concurrently[Case](
    check: Callable[[Case], object], cases: Iterable[Case]
) -> dict[Case, Future]:
    """Run ``check`` on each case and return completed futures; ``result()`` re-raises any error."""
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(check, case) for case in cases}


def get_selected_names(request) -> list[str]:
    """Return the distinct ``name`` parameters of selected tests that use the requesting fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in tests))
