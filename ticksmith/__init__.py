"""ticksmith: Spark-native preparation and auditing of daily market data.

Every job is a plain ``DataFrame -> DataFrame`` function built on the
DataFrame API, with symbol and date as ordinary columns, so one plan covers
every symbol and every day at once.

Packages:

* ``ticksmith.functions`` - column expressions (lenient number parsing, side
  normalisation, mid price, Black-Scholes helpers).
* ``ticksmith.sources`` - typed readers for the stored tables and the landed
  provider feeds, plus partitioned writers and manifests.
* ``ticksmith.operators`` - the cleaning, alignment, audit and analytics
  operators.
* ``ticksmith.plans`` - named jobs of ``(spark, dataset_root)`` that wire the
  operators to the tables.
* ``ticksmith.streaming`` - Structured Streaming versions of ingest and
  cleaning that keep stored tables current as data lands.
"""

__version__ = "0.1.0"
