"""Warehouse jobs and cohort reports composed from the operators."""
