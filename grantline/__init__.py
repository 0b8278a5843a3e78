"""grantline: clean, link and analyse granted-patent feeds with Spark.

The package turns raw patent-office feeds (grants, abstracts, inventors, owners,
places and applications) into cleaned, linked tables, answers ranking and trend
questions over them, and exports leaderboard, CSV, JSON and chart-ready reports.
Everything runs as Spark DataFrame plans, so the same code serves a laptop and a
cluster.

Sub-packages:

* ``functions`` - column expressions (missing-value tokens, year parsing, name
  building, number formatting).
* ``sources``   - feed readers, CSV/TSV/JSON sinks, table publishing, storage
  layouts for lookups, and the shared work folder.
* ``operators`` - DataFrame -> DataFrame steps: cleaning, analytics, ranking,
  reports, quality checks, approximate answers and lookups.
* ``plans``     - whole jobs (clean, load, report, full refresh) and one function
  per named query taking ``(spark, data_dir)``.
* ``streaming`` - incremental versions of the cleaning and totals jobs.
"""

__version__ = "0.1.0"
