"""Spatial queries and space-time hot-spot analysis on Spark DataFrames.

The package uses three schema conventions throughout:

* a *point* has double columns ``x`` and ``y``;
* a *rectangle* has double columns ``xmin``, ``ymin``, ``xmax`` and ``ymax``, with inclusive bounds;
* an *event* is a point with a wall-clock timestamp ``ts``.

All other columns are treated as payload and passed through.
"""

__version__ = "0.1.0"
