"""sluice: Spark jobs that grade, screen, enrich and summarise surface-water monitoring data.

The package is a library of ``DataFrame -> DataFrame`` operators and ``Column``
functions, plus end-to-end table builders in :mod:`sluice.plans`.
"""

__all__ = ["config", "schemas"]
