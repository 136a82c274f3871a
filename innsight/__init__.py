"""innsight: hotel booking, hotel location and weather analytics on Spark.

The package is a set of plain functions from DataFrames to DataFrames, plus a
few jobs that write tables. Subpackages:

* ``functions``  column expressions (date parsing, geohash, coordinate checks,
  stay classes, JSON message bodies);
* ``sources``    readers and writers (files, JDBC, the message log, published
  ORC tables, the load-checkpoint log);
* ``operators``  table operators (booking gaps, upserts, proximity joins, ...);
* ``plans``      composite jobs and the named queries built from them;
* ``streaming``  the resumable weather-log consumer.
"""

__version__ = "0.1.0"
