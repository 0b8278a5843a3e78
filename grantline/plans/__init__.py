"""Whole jobs and the named queries.

* ``cleaned`` - the cleaned tables of a feed folder, built lazily once per run.
* ``jobs``    - the clean, load, report and full-refresh jobs.
* ``queries`` - one function per named query, taking ``(spark, data_dir)``.
"""
