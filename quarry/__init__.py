"""quarry: analytics and data-mining operators on Spark DataFrames.

Every operator takes DataFrames and column names and returns a DataFrame, so
the work stays inside Spark's optimizer and runs distributed.  Sub-packages:

* ``sources``   - typed readers and writers for the raw inputs
* ``functions`` - column expressions (parsing, title case, binning, digests)
* ``operators`` - reusable DataFrame operators (cleaning, statistics, cubes,
  basket mining, features, classification, clustering)
* ``plans``     - the analyses built from them, one function per report
* ``streaming`` - incremental upserts and appends with Structured Streaming
"""

__version__ = "0.1.0"
