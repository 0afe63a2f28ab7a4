"""Fault injection for simulating job failures around manifest publication."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from leafcast.sources import files


@contextmanager
def stop_at_publishing(path_part: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or, if `after`, just after) publishing a manifest whose path contains `path_part`."""
    original_publish = files.publish_text

    def publish_with_failure(spark, path, text):
        if after or path_part not in path:
            original_publish(spark, path, text)
        if path_part in path:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(files, "publish_text", publish_with_failure)
        yield
