"""Execution strategies that bound task size when data is skewed toward one league, team or duplicated fixture."""
