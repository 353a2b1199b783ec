"""Running independent Spark jobs side by side from driver threads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, TypeVar

T = TypeVar("T")


def run_all(tasks: list[Callable[[], T]], parallelism: int) -> list[T]:
    """Run tasks up to ``parallelism`` at a time; results in task order.

    Spark schedules the jobs of concurrent threads side by side, so small
    independent jobs do not queue behind each other. Every task finishes,
    or its error is raised, before this returns.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
