"""Versioned runs: timestamped folders of tables, committed by a marker.

A run lives in a folder named by its UTC start time.  Whoever writes a run first
reserves the folder, so of two runs started in the same second one is refused.
Each mode's examples and each fitted transform are written as tables below it,
and an empty ``_SUCCESS`` marker is written last.  Readers only consider runs with a
marker, so a stopped or still running job is never read, and a stopped run can
simply be rerun under a new name.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable

from seqforge.sources import storage

COMMIT_MARKER = "_SUCCESS"
RESERVATION = "_RESERVED"
RUN_NAME_FORMAT = "%Y-%m-%d-%H-%M-%S"
RUN_NAME_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2}$")


def run_path(template: str, clock: Callable[[], datetime.datetime] | None = None) -> str:
    """``template`` with the start time (UTC) in place of its ``strftime`` fields."""
    now = (clock or (lambda: datetime.datetime.now(datetime.timezone.utc)))()
    if now.tzinfo is None:
        now = now.replace(tzinfo=datetime.timezone.utc)
    return now.astimezone(datetime.timezone.utc).strftime(template.rstrip("/"))


def refuse_existing(run: str) -> None:
    if storage.exists(run):
        raise FileExistsError(f"run {run} already exists; refusing to write into it")


def reserve(run: str) -> None:
    """Claim a run folder that does not exist yet, for this writer alone."""
    refuse_existing(run)
    try:
        storage.reserve(f"{run}/{RESERVATION}")
    except FileExistsError:
        raise FileExistsError(f"run {run} was reserved by another writer") from None


def commit(run: str) -> None:
    """Write the commit marker; call it after every table of the run is written."""
    storage.write_text(f"{run}/{COMMIT_MARKER}", "")


def is_committed(run: str) -> bool:
    return storage.exists(f"{run}/{COMMIT_MARKER}")


def latest_committed_run(root: str) -> str:
    """The committed run under ``root`` with the greatest timestamp name."""
    names = [n for n in storage.list_dirs(root) if RUN_NAME_PATTERN.match(n)]
    for name in sorted(names, reverse=True):
        run = f"{root.rstrip('/')}/{name}"
        if is_committed(run):
            return run
    raise FileNotFoundError(f"no committed run under {root}")


def mode_examples(run: str, mode: str) -> str:
    return f"{run}/{mode}/examples"


def mode_transform(run: str, mode: str) -> str:
    return f"{run}/{mode}/transform"
