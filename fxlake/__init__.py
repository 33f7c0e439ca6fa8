"""fxlake: foreign-exchange trade ingestion, valuation and reporting on Apache Spark.

The package turns a keyed stream of JSON trade records into an hourly-partitioned,
catalogued Parquet table, loads FX-rate and bitcoin-price documents into history
tables, and values, validates and profiles trades with DataFrame operators.

Layout:

* ``functions``  column expressions (JSON decoding, time keys, typed casts)
* ``sources``    readers for stored tables, streams and provider documents
* ``operators``  ``DataFrame -> DataFrame`` building blocks (lookups, rates, reports)
* ``streaming``  the micro-batch ingestion job and stateful stream queries
* ``plans``      runnable jobs that read a data folder and return a result DataFrame
"""

__version__ = "0.1.0"


def ship_with_tasks() -> None:
    """Serialise fxlake functions by value into Python tasks, so executors run
    them without having the package installed."""
    from pyspark import cloudpickle

    import fxlake

    cloudpickle.register_pickle_by_value(fxlake)
