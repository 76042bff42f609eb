"""Purchase-order analytics on Spark.

Dashboard summaries, KPIs, report datasets, monitors and activity-log queries
over purchase orders, expressed as DataFrame transformations that Catalyst
plans and Spark executes in parallel.

Layout:

* ``sources``   typed reads, ingestion, audits, profiles, JDBC and exports
* ``functions`` column expressions (dates, periods, tax ids, text)
* ``operators`` reusable DataFrame operators (filters, joins, aggregates,
  windows, paging, calendar spines)
* ``plans``     the queries themselves, one function per query
* ``streaming`` Structured Streaming jobs for monitors and counters
"""

from orderlens.session import build_session, work_dir
from orderlens.tables import OrderData

__all__ = ["OrderData", "build_session", "work_dir"]
