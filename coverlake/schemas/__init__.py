"""Schemas, keys and constraints for every table that the jobs read or write."""

from coverlake.schemas.table import ForeignKey, Table

__all__ = ["ForeignKey", "Table"]
