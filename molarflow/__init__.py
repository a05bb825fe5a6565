"""molarflow: Spark jobs for dental imaging data.

The package turns stored imaging objects (CT volumes, jaw surface scans, raw
image files), viewer slider events, stage records and storage inventories into
tables with Spark DataFrames.

Layout:

* ``sources``   - readers and writers: binary file listings, JSON Lines records,
                  NIfTI volume and STL mesh decoders.
* ``functions`` - column expressions: stage record texts, URI splitting, file
                  names and types, rigid transforms, strict JSON line parsing.
* ``operators`` - DataFrame to DataFrame operators grouped by domain.
* ``plans``     - jobs and queries over named tables in a folder; each query
                  takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the stage jobs and the pose
                  and activity tables.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Executors may not have the package installed; pickling its functions by
    value lets decoders and per-row models run there all the same.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
