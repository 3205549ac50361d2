"""Readers for stored tables, delivered CSV logs, the vehicle workbooks and range rules."""

from voltaic.sources.rules import load_rules, rules_validation
from voltaic.sources.tables import read_table
from voltaic.sources.vehicles import vehicle_dimension

__all__ = ["read_table", "load_rules", "rules_validation", "vehicle_dimension"]
