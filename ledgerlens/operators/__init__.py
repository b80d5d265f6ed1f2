"""Reusable DataFrame steps: filters, concept tagging, panels and versions."""
