"""Test suite for tillhouse."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
