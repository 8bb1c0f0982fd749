"""Reusable DataFrame operators: encoding, aggregation, ordering, metrics, boxes."""
