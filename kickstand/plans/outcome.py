"""Status values and types for reporting per-day job failures."""

from __future__ import annotations

from dataclasses import dataclass

OK = "ok"
MISSING = "missing"
REFUSED = "refused"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Failure:
    """The status and reason reported when a step does not complete for a day."""

    status: str
    reason: str


# Keyed by day. Successful days are omitted.
Failures = dict[str, Failure]
