"""ledgerloom: a layered commerce and operations warehouse on Apache Spark.

Raw extracts are loaded into a ``raw`` layer, cleaned into ``silver``,
modelled into ``gold`` and published as ``mart`` views. Every step is a
DataFrame function built from native Spark expressions, so the same code
runs on a laptop and on a large cluster.

Sub-packages:

* ``functions``  column expressions (identifier cleaning, date and number
  parsing, quality flags, rounding)
* ``sources``    raw extract reading, CSV ingest and export, the layered
  warehouse catalog
* ``operators``  silver, gold and mart transformations, reports and KPIs
* ``plans``      whole-warehouse jobs (refresh, publish, report) and one
  entry point per query
* ``streaming``  incremental versions of the funnel, device-health, KPI and
  data-health jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
