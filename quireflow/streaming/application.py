"""Orchestration of streaming jobs and their dependencies as a single application."""

import logging
import time
from collections.abc import Callable, Iterable
from datetime import timedelta
from graphlib import TopologicalSorter
from threading import Event

from pyspark.sql.streaming import StreamingQuery

from quireflow.functions.times import MINUTE
from quireflow.streaming.jobs import POLL_SECONDS, StreamJob, catch_up

logger = logging.getLogger(__name__)


class Application:
    """A DAG of named jobs, each with its own home directory under the application's ``home``."""

    def __init__(self, home: str):
        self.home = home
        self.inputs: dict[str, tuple[str, ...]] = {}
        self._builders: dict[str, Callable[..., StreamJob]] = {}
        self._jobs: dict[str, StreamJob] = {}

    def add(self, name: str, builder: Callable[..., StreamJob], *inputs: str) -> None:
        """Register a job. ``builder`` receives the ``inputs`` jobs, then the job's home."""
        self._builders[name], self.inputs[name] = builder, inputs

    def job(self, name: str) -> StreamJob:
        """Return the named job, building it on first use."""
        if name not in self._jobs:
            upstream_jobs = [self.job(upstream) for upstream in self.inputs[name]]
            self._jobs[name] = self._builders[name](
                *upstream_jobs, f"{self.home}/{name}"
            )
        return self._jobs[name]

    def with_inputs(self, names: Iterable[str]) -> set[str]:
        """Return the given job names and all their transitive dependencies."""
        return {
            job_name
            for name in names
            for job_name in (name, *self.with_inputs(self.inputs[name]))
        }

    def run(
        self,
        trigger_interval: timedelta | None = None,
        stop: Event | None = None,
        names: Iterable[str] = (),
    ) -> None:
        """Run the named jobs, or all jobs by default.

        With ``trigger_interval``, run until stopped. Otherwise process available data and return.
        """
        if trigger_interval is None:
            self.catch_up(names or self.inputs, stop)
        else:
            self.follow(names or self.inputs, trigger_interval, stop or Event())

    def catch_up(self, names: Iterable[str], stop: Event | None = None) -> None:
        """Process all available data, running jobs in dependency order."""
        sorter = TopologicalSorter(
            {name: self.inputs[name] for name in self.with_inputs(names)}
        )
        sorter.prepare()
        while sorter.is_active() and not (stop and stop.is_set()):
            ready_names = sorted(sorter.get_ready())
            catch_up(*map(self.job, ready_names), stop=stop)
            sorter.done(*ready_names)

    def follow(
        self,
        names: Iterable[str],
        trigger_interval: timedelta,
        stop: Event,
        grace_period: timedelta = MINUTE,
    ) -> None:
        """Run jobs continuously and log their progress until ``stop`` is set or a job fails.

        Upstream jobs catch up first, so lookups never read a partially loaded table. On shutdown,
        in-flight batches have ``grace_period`` to finish.
        """
        names = self.with_inputs(names)
        self.catch_up(
            {upstream for name in names for upstream in self.inputs[name]}, stop
        )
        queries: dict[str, StreamingQuery] = {}
        last_logged_batch_ids: dict[str, int] = {}
        try:
            while not stop.is_set():
                for name in sorted(names - queries.keys()):
                    queries[name] = self.job(name).start(trigger_interval)
                for name, query in queries.items():
                    _monitor_query(name, query, last_logged_batch_ids)
                stop.wait(POLL_SECONDS)
        finally:
            _stop_when_idle(queries.values(), grace_period)


def _monitor_query(
    name: str, query: StreamingQuery, last_logged_batch_ids: dict[str, int]
) -> None:
    if error := query.exception():
        raise RuntimeError(f"job {name} failed") from error
    progress = query.lastProgress
    if (
        progress
        and progress.numInputRows
        and last_logged_batch_ids.get(name) != progress.batchId
    ):
        last_logged_batch_ids[name] = progress.batchId
        logger.info(
            "%s: batch %d took %d ms", name, progress.batchId, progress.batchDuration
        )


def _stop_when_idle(queries: Iterable[StreamingQuery], grace_period: timedelta) -> None:
    deadline = time.monotonic() + grace_period.total_seconds()
    active_queries = list(queries)
    while active_queries := [query for query in active_queries if query.isActive]:
        for query in active_queries:
            if not query.status["isTriggerActive"] or time.monotonic() > deadline:
                query.stop()
        time.sleep(POLL_SECONDS / 10)
