"""viewstar: viewing-analytics warehouse jobs on Apache Spark.

The package reads a star schema of subscribers, titles and player
configurations around playback sessions, validates and loads it, and
computes the platform's reports (content rankings, churn features,
prime-time revenue, daily traffic, demographic engagement and more) as
DataFrame plans that Catalyst optimises and executors run.

Layout:

* ``schema``      declared table schemas and column length limits
* ``session``     session settings and shared scratch locations
* ``sources``     table readers, the warehouse catalog, JDBC and CSV
* ``functions``   column expressions shared by the reports
* ``operators``   the reports and table jobs, DataFrame in, DataFrame out
* ``plans``       multi-step jobs (refresh, append, export) and the
                  ``(spark, data_dir)`` entry points of every query
* ``streaming``   Structured Streaming jobs over the session feed
"""

__all__ = ["schema", "session"]
