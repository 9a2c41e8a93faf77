"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from paysift.plans import log_jobs, registry_jobs, screening_jobs, verdict_jobs

_MODULES = (log_jobs, registry_jobs, screening_jobs, verdict_jobs)


def jobs() -> dict[str, Callable]:
    """Job name (without the ``_job`` suffix) to function."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))
