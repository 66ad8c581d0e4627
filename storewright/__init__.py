"""storewright: a Spark-native warehouse for game-storefront catalog and activity data.

Landed API replies become dated bronze snapshots and append-only logs; those are
cleaned into four typed silver tables and modelled as a star schema of
dimensions, bridges and facts, from which the reports are computed.

Every builder is a pure ``DataFrame -> DataFrame`` function; only
``storewright.sources`` and the jobs in ``storewright.plans.jobs`` and
``storewright.streaming`` touch storage. ``storewright.queries`` exposes one
``(spark, root) -> DataFrame`` function per named query over a folder of
landing tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "queries", "session"]
