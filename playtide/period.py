"""Default reporting period for the predefined queries."""

import inspect
from collections.abc import Callable
from datetime import UTC, date, datetime

from playtide.functions.time import Schedule

START = datetime(2026, 9, 1, tzinfo=UTC)
NOW = datetime(2026, 9, 10, 12, tzinfo=UTC)
FIRST_DAY = START.date()
TODAY = NOW.date()

# Models are trained on data before this cutoff; the rest of the period is held out for evaluation.
TRAINING_END = datetime(2026, 9, 8, tzinfo=UTC)


def period_ending_at(query: Callable, as_of: datetime) -> dict[str, object]:
    """Return kwargs that shift a query's period to end at `as_of` (UTC). The start and splits shift by whole days."""
    day_offset = as_of.date() - TODAY

    def shift_default(default: date | Schedule) -> date | Schedule:
        if isinstance(default, Schedule):
            return Schedule(
                default.first + day_offset, default.last + (as_of - NOW), default.every
            )
        return as_of if default == NOW else default + day_offset

    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    return {
        name: shift_default(default)
        for name, default in defaults.items()
        if isinstance(default, date | Schedule)
    }
