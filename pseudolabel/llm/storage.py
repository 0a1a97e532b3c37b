"""Intermediate tables of the corpus operators."""

from pseudolabel.sources.work_tables import Scratch

__all__ = ["Scratch"]
