"""Failure isolation, so that an error in one poll does not fail the others.

Steps process polls in batches, and a failed Spark write commits nothing. A failed batch is
therefore bisected and each half retried in order until the failing polls are isolated. Each retry
rereads the history, so an error raised for a single poll is attributed to it without bisection.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from storytide.operators.timeline import Poll, Timeline
from storytide.session import run_concurrently
from storytide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Step = Callable[[Timeline], object]

# (poll id, failed step name, cause)
Failure = tuple[str, str, str]

MAX_CAUSE_LENGTH = 2000

# Matches the errors Spark raises when a job is interrupted or cancelled externally.
_CANCELLATION_PATTERN = re.compile(
    r"Interrupted(IO)?Exception|ClosedByInterrupt|Job \d+ cancelled"
)


@dataclass(frozen=True)
class IsolationPolicy:
    """Execution policy for running steps with per-poll failure isolation.

    Independent steps run concurrently by default, so one may write a poll's rows while another
    fails. With `stepwise`, they run sequentially and a failed poll skips the remaining steps.
    `drill` is a fault injection hook, called with each poll and step name before the step runs.
    """

    stepwise: bool = False
    drill: Callable[[Poll, str], None] | None = None

    def survivors(
        self, warehouse: Warehouse, timeline: Timeline | None, steps: Mapping[str, Step]
    ) -> Timeline | None:
        """Run the steps, record any failures and return the polls that succeeded."""
        for names in [[name] for name in steps] if self.stepwise else [list(steps)]:
            if timeline is None:
                break
            tasks = {
                name: partial(self._failures, name, steps[name], timeline)
                for name in names
            }
            failures = sum(run_concurrently(warehouse.spark, tasks).values(), [])
            if failures:
                warehouse.failed_steps.append_few(failures)
                timeline = timeline.excluding({poll_id for poll_id, _, _ in failures})
        return timeline

    def _failures(self, name: str, step: Step, timeline: Timeline) -> list[Failure]:
        """Call `drill` per poll, run the step on the polls that pass and return all failures."""

        def run_hook(batch: Timeline) -> None:
            self.drill(batch.polls[0], name)

        hook_batches = (
            [Timeline((poll,)) for poll in timeline.polls] if self.drill else []
        )
        failures = [
            failure
            for batch in hook_batches
            for failure in _try_step(name, run_hook, batch)
        ]
        failed_ids = {poll_id for poll_id, _, _ in failures}
        remaining = timeline.excluding(failed_ids) if failed_ids else timeline
        return failures + (_try_step(name, step, remaining) if remaining else [])


def is_cancellation(error: Exception) -> bool:
    """Return whether the error indicates an external interruption or cancellation."""
    cause = f"{type(error).__name__}: {error}"
    return (
        isinstance(error, InterruptedError)
        or _CANCELLATION_PATTERN.search(cause) is not None
    )


def _try_step(name: str, step: Step, timeline: Timeline) -> list[Failure]:
    try:
        step(timeline)
        return []
    except Exception as error:
        cause = f"{type(error).__name__}: {error}"
        # Cancellation is not a poll failure, so re-raise and let the next run retry the poll.
        if is_cancellation(error):
            raise
    if len(timeline.polls) > 1:
        first_half, second_half = timeline.halves()
        return _try_step(name, step, first_half) + _try_step(name, step, second_half)
    poll_id = timeline.polls[0].poll_id
    cause = cause[:MAX_CAUSE_LENGTH]
    logger.error("poll %s failed in %s: %s", poll_id, name, cause)
    return [(poll_id, name, cause)]
