"""Fault injection helpers that fail a job or its tasks at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from farelake.sources.location import Location


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def killed_when(is_time: Callable[[str], bool]) -> Iterator[None]:
    """Raise `SimulatedCrash` in place of the first rename whose target path satisfies `is_time`."""
    original_move_to = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        if is_time(str(target)):
            raise SimulatedCrash(str(target))
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash):
        yield


def crash_on_rename(rename_index: int):
    """Simulate a crash in place of the rename at the given zero-based index."""
    rename_counter = count()
    return killed_when(lambda target: next(rename_counter) == rename_index)


def crash_on_publish(path_fragment: str):
    """Simulate a crash just before a path containing `path_fragment` is published to a table."""
    return killed_when(
        lambda target: path_fragment in target and "/_replaced/" not in target
    )


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Wrap `df` so that each task's first attempt fails after emitting all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
