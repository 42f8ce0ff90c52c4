"""Splits, weights, learners, stacking, tuning and explanation on MLlib."""
