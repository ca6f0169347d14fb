"""lakeload: typed ingestion, curation and incremental loading on Spark DataFrames.

Sub-packages:

* ``functions`` - column conversions from landed text to typed values;
* ``operators`` - mapping, contract checks, incremental filters and
  skew-safe building blocks (latest row per key, global positions, top-k);
* ``sources``   - readers for Excel workbooks, CSV, Parquet and JDBC;
* ``sinks``     - Parquet tables with append and versioned replace, staging,
  reject logs and clustered layouts;
* ``plans``     - the load flows and the reports built on them;
* ``streaming`` - recurring loads of newly landed files.
"""

__version__ = "0.1.0"
