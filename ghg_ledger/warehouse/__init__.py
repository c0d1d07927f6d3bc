"""Warehouse storage layer: tables, seed data and Spark catalog registration."""

from ghg_ledger.warehouse.store import Run, Warehouse

__all__ = ["Run", "Warehouse"]
