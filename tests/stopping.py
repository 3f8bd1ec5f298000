"""Failure injection for testing how jobs recover after a restart."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


class FailureInjector:
    """Fails a job immediately after its first write to each path under its output folder."""

    def __init__(self) -> None:
        self._written: dict[Path, set[str]] = {}

    def then_stop(self, write: Callable) -> Callable:
        def write_then_fail(writer, path, *args, **kwargs):
            write(writer, path, *args, **kwargs)
            for folder in Path(path).parents:
                if folder in self._written and path not in self._written[folder]:
                    self._written[folder].add(path)
                    raise InjectedFailure(path)

        return write_then_fail

    def run(self, job: Callable, output_folder: Path):
        """Restart ``job`` after each injected failure until it succeeds, and return its result."""
        written_paths = self._written[output_folder] = set()
        while True:
            prior_failures = len(written_paths)
            try:
                result = job()
            except (InjectedFailure, StreamingQueryException):
                if len(written_paths) == prior_failures:
                    raise
            else:
                assert self._written.pop(output_folder)
                return result


@contextmanager
def stopping_writes() -> Iterator[FailureInjector]:
    injector = FailureInjector()
    patched_methods = {
        name: injector.then_stop(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with mock.patch.multiple(DataFrameWriter, **patched_methods):
        yield injector
