"""Recommendation models.

Each model implements ``recommend(footprints, k)``, which returns the input rows with their recommendations added:
``ranks`` (candidate ranks, best first), ``scores`` and ``is_fallback``.
"""
