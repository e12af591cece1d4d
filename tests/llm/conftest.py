"""Fixtures shared with the other tests."""

from sparkfixtures import spark

__all__ = ["spark"]
