"""Immutable value objects that configure jobs: filters, definitions, bin rules and trees."""
