"""starmart: a music-streaming warehouse built on Spark.

Raw activity logs and a song catalogue are staged into typed tables, turned
into a star schema (songplays fact; users, songs, artists and time
dimensions) and analysed with DataFrame jobs that scale with the cluster.

Subpackages:

* ``functions`` - column expressions (epoch conversion, calendar parts,
  user-agent and location parsing).
* ``sources``   - reading inputs, JSON staging with quarantine, the warehouse
  catalog, CSV export.
* ``operators`` - reusable DataFrame building blocks (record de-duplication,
  song matching, surrogate keys, ordered scans, graph iterations).
* ``plans``     - the star-schema transforms, reports and the ETL pipeline.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
