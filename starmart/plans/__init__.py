"""Warehouse transforms, reports and pipelines, as DataFrame plans."""
