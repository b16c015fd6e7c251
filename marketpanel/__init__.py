"""marketpanel: Spark-native analytics for daily market listing snapshots.

The package turns stored listing pages and landed snapshot files into typed,
refined tables (daily summary, renamed detail, per-ticker indicators, current
price bars) with plain PySpark DataFrame operators that chain with
``DataFrame.transform``.

Layout:

* ``functions``  - column expressions (pt-BR numbers, strict dates, HTML text).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``sources``    - readers and writers: snapshot folders, CSV, catalog tables.
* ``streaming``  - Structured Streaming jobs that keep the tables current.
* ``plans``      - end-to-end jobs over a folder of source tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # The few Python helpers that run inside tasks (entity decoding, the
    # tolerant page reader, streaming batch functions) are pickled by value, so
    # executors can run them without this package installed on them.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
