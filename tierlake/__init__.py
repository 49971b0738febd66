"""tierlake: layered (bronze, silver, gold) batch analytics on Spark.

The library lands monthly trip-record files, conforms their drifting column
names and types into a bronze table, refines bronze into a month-partitioned
silver table and publishes gold aggregates.  Every operator is a pure
``DataFrame -> DataFrame`` function so it composes with ``DataFrame.transform``
and leaves planning to Catalyst.
"""

__version__ = "0.1.0"
