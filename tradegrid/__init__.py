"""Foreign-trade and electricity reporting jobs on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (delivered
lines, saved results, key-value table, documents), ``operators`` (totals,
reports, quality findings, sketches, models), ``plans`` (sinks, jobs and
the query catalog) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
