"""courtline: tennis match feeds turned into analytics-ready tables on Spark.

The package ingests raw feed envelopes and landed fixture snapshots, decodes
the statistics embedded in each fixture, normalises fixtures into players,
tournaments, matches, participation rows and per-match statistics, links
players to an external registry by name, and loads the results into Parquet
targets incrementally (one day or a whole range of feed dates).

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the whole job and the work is spread over the
cluster.  Sub-packages:

* ``functions`` - column expressions (parsing, coercion, name keys, decoding)
* ``sources``   - table, feed envelope, snapshot and registry readers
* ``operators`` - generic reshaping operators (first-row-per-key, pivots, ...)
* ``plans``     - the tennis model, loads, registry linkage and reports
* ``streaming`` - Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
