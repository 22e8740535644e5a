"""Fault injection helpers that fail a job immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from clickledger.sources.paths import SharedPath

_original_create_text = SharedPath.create_text

# Maps each commit file URI that triggers a failure to whether the file is written before failing.
_injected_failures: dict[str, bool] = {}


def create_text_or_stop(path: SharedPath, text: str) -> None:
    """Wrap `SharedPath.create_text`, raising once if a failure is registered for the path."""
    if _injected_failures.get(path.uri, True):
        _original_create_text(path, text)
    if _injected_failures.pop(path.uri, None) is not None:
        raise RuntimeError("stopped for the test")


@contextmanager
def stopped_at(output: Path, commit: int, after_it: bool = False) -> Iterator[None]:
    """Inject a failure just before `commit` is published (after, if `after_it`) and assert that the block raises it."""
    _injected_failures[f"{output}/_commits/{commit:08d}.json"] = after_it
    with pytest.raises(Exception, match="stopped for the test"):
        yield
