"""Distributed sorting, checking and generation of ``<number>. <text>`` line files on Spark."""

__version__ = "0.1.0"
