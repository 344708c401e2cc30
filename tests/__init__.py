"""Test suite for tallystar."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
