"""Fault injection around revision publishing. The test fails unless the wrapped block reaches the injection point."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest

from tilltune.sources.files import publish_text

FAILURE_MESSAGE = "stopped by the test"


def fail_before_publish() -> AbstractContextManager:
    """Inject a failure after a revision's data files are written but before its manifest is published."""
    return _inject_publish_failure(lambda *_: None)


def fail_after_publish() -> AbstractContextManager:
    """Inject a failure after a revision is published but before the stream commits its micro-batch."""
    return _inject_publish_failure(publish_text)


@contextmanager
def _inject_publish_failure(publish: Callable) -> Iterator[None]:
    def publish_and_fail(*args) -> None:
        publish(*args)
        raise RuntimeError(FAILURE_MESSAGE)

    with patch("tilltune.sources.store.publish_text", publish_and_fail), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        yield
