"""tunelens: music catalog and listening analytics on Spark.

The library is a set of functions from DataFrames to DataFrames, grouped as:

- ``tunelens.sources``   readers and writers (parquet tables, headerless text tables, CSV, text lines)
- ``tunelens.functions`` column expressions (field splitting, unwrapping, cohorts, ratios)
- ``tunelens.operators`` relational building blocks (joins, cohort aggregates, ranking, cleaning, clustering)
- ``tunelens.plans``     whole jobs over a folder of tables, one function per report or export
- ``tunelens.streaming`` the same analyses kept up to date over a stream of plays

The library never creates a SparkSession and never collects table rows to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
