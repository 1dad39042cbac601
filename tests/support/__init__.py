"""Shared row builders and assertion helpers for tests."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
