"""quarry: taxi, airline and retail analytics as composable PySpark jobs.

The package is organised by role:

* ``quarry.sources``   readers for parquet tables, CSV/TSV folders, raw files and zip archives
* ``quarry.functions`` column expressions (lenient numbers, dates from parts, text tidying, safe names)
* ``quarry.operators`` ``DataFrame -> DataFrame`` building blocks (null handling, quantiles,
  global ordering at scale, row changes, reshaping, basket mining, regression)
* ``quarry.plans``     the analytical jobs themselves, one function per report, each taking
  ``(spark, data_dir)`` and returning a DataFrame
* ``quarry.streaming`` Structured Streaming jobs over watched folders
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
