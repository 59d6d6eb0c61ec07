"""Product analytics for an online shop, written as Spark jobs.

The package turns the shop's raw feeds (users, products, an event log, a
search log and a table of query vectors) into KPIs, signup-cohort retention
and search-behaviour segments.  Everything is expressed with DataFrames,
Spark SQL and MLlib so that Catalyst plans the work and it scales out with
the cluster.

Layout
------
``schemas``     declared schemas of the raw feeds and the typed tables
``session``     session settings and the shared work folder
``functions``   column expressions shared by many operators (weeks, cohorts,
                timestamp parsing, nearest-centre assignment)
``sources``     readers, loaders, table layouts, exports and the JDBC extract
``operators``   DataFrame -> DataFrame building blocks (KPIs, cohorts, search
                features, segments, machine learning, audits, generators)
``plans``       jobs of ``(spark, data_dir)`` that read the feeds, run the
                operators and persist results
``streaming``   Structured Streaming versions of ingest and the KPIs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
