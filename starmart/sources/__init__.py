"""Inputs and outputs: raw tables, JSON staging, the warehouse and CSV export."""
