"""Trajectory operators.

Operators expect the standard columns ``row_id``, ``id``, ``t``, ``lon`` and ``lat`` produced by
:func:`wakeline.operators.normalize.standardize`. Those that depend on row order within a track take
and return :class:`wakeline.scaling.ordered.OrderedGroups`, so chained operators share shuffles.
"""
