"""ratewise: rating analytics and ALS product recommendation on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``ratewise.sources``   -- declared table schemas, CSV import/export, snapshot tables
* ``ratewise.functions`` -- column expressions (rating parsing, split hashing, dot products)
* ``ratewise.operators`` -- dictionaries, encoding, profiling, splitting, scoring, top-k, ALS
* ``ratewise.streaming`` -- Structured Streaming jobs over the rating change feed
* ``ratewise.plans``     -- end-to-end jobs that read a folder of tables and write results
"""

__version__ = "0.1.0"
