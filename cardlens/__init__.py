"""Card-transaction and loan-application analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` skew-safe DataFrame transformations,
``sources`` all storage I/O, ``plans`` the batch jobs and ``streaming`` their streaming
equivalents.
"""

__version__ = "0.1.0"
