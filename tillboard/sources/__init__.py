"""Schemas and readers for the source tables."""

from tillboard.sources.schemas import SchemaError
from tillboard.sources.warehouse import Source, Warehouse

__all__ = ["SchemaError", "Source", "Warehouse"]
