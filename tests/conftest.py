"""Fixtures shared by the test modules live in ``sparkfixtures``."""

from sparkfixtures import odd, sf0001, sf001, spark

__all__ = ["odd", "sf0001", "sf001", "spark"]
