"""tillsync: change capture and replication for point-of-sale databases, on Spark.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees one
plan per job and can prune columns, push filters into the scans and pick join
strategies. ``source_id`` is part of every key, join and window: one job serves
any number of store databases at once and the work spreads across the cluster.

Subpackages:

* ``sources``   -- readers and writers: parquet extracts, JDBC, sync names,
                   inbound poll responses, request sinks.
* ``functions`` -- column expressions shared by the operators (text forms,
                   JSON member access, key normalisation).
* ``operators`` -- the data work: capture, queues, payloads, acknowledgements,
                   inbox, receiving side, retention, journal health.
* ``plans``     -- whole jobs that read a folder of tables and compose operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
