"""Run each module's tests concurrently, since a small Spark job leaves most cores idle.

A test is submitted to the thread pool up front if it only takes parametrized arguments, `tmp_path`
and `SHARED_FIXTURES`. All other tests wait for the submitted ones to finish and then run serially.
"""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest
from pyspark.sql import SparkSession

SHARED_FIXTURES = {
    "spark",
    "as_if_large",
    "tiny",
    "sample",
    "awkward",
    "toy",
    "hourly",
    "skewed",
    "check",
}

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="module", autouse=True)
def start_ahead(request, spark, tmp_path_factory):
    def resolve_fixture(name: str):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    with ThreadPoolExecutor(max_workers=6) as pool:
        for test in (
            test for test in request.session.items if test.module is request.module
        ):
            parameters = test.callspec.params if hasattr(test, "callspec") else {}
            required_fixtures = set(inspect.signature(test.function).parameters) - set(
                parameters
            )
            if required_fixtures <= SHARED_FIXTURES | {"tmp_path"}:
                arguments = parameters | {
                    name: resolve_fixture(name) for name in required_fixtures
                }
                test.stash[_OUTCOME] = pool.submit(_run_test, test.function, arguments)
        yield
        pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    if _OUTCOME in pyfuncitem.stash:
        pyfuncitem.stash[_OUTCOME].result()
        return True
    wait(
        test.stash[_OUTCOME]
        for test in pyfuncitem.session.items
        if _OUTCOME in test.stash
    )
    return None


def _run_test(test: Callable, arguments: dict) -> None:
    # Set the active SparkSession for this worker thread.
    SparkSession.builder.getOrCreate()
    test(**arguments)
