"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from hubscope.session import new_folder, stored

__all__ = ["new_folder", "stored"]
