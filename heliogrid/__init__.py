"""Spark jobs for daily gridded meteorology and irradiance data.

The package decodes daily global grids into Parquet, links grid points to
world cities with distributed radius and nearest-neighbour joins, and
computes the per-city models, monthly averages, dashboard views, profiles
and data-quality reports built on them.
"""

__version__ = "0.1.0"
