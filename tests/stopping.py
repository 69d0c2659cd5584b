"""Fault injection helpers that simulate a cluster failure at a chosen write."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_at(owner: type, method: str, path_part: str = "", skip: int = 0):
    """Inject a failure into ``method`` for tables or files whose path contains ``path_part``.

    The first ``skip`` matching calls run normally. The enclosed block must raise the injected failure.
    """
    original = getattr(owner, method)
    call_counter = count()

    def inject_failure(self, *args, **kwargs):
        if (
            path_part in getattr(self, "location", self).uri
            and next(call_counter) >= skip
        ):
            raise SimulatedFailure("stopped on purpose")
        return original(self, *args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
