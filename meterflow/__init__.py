"""meterflow: Spark-native analytics over taxi trip records.

The library is a set of plain functions from DataFrame to DataFrame:

* ``meterflow.sources``   - read monthly trip deliveries, declared-schema ingest,
  the zone lookup CSV, result sinks and partitioned trip tables.
* ``meterflow.functions`` - calendar and arithmetic column expressions that do not
  depend on the session time zone or ANSI mode.
* ``meterflow.operators`` - period filters, dimension joins, aggregates, time
  buckets, window rankings and per-group top-k with explicit tie rules.
* ``meterflow.plans``     - the ready-made trip analyses built from those operators,
  and jobs that run them over a folder of tables.
* ``meterflow.streaming`` - the same analyses kept current over a stream of
  arriving trip files, restartable from a checkpoint.

Every function returns a lazy DataFrame; nothing is collected on the driver.
"""

__version__ = "0.1.0"
