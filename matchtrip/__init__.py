"""matchtrip: trip-cost analytics for football matches on Apache Spark.

The library turns raw match listings, ticket offers, air fares, airports,
exchange rates, hotel and rental offers (and the saved pages they were read
from) into clean typed tables, joins them by city and time window into priced
round-trip itineraries, and reports the cheapest cities, weekdays and lengths
of stay together with fare and lodging price trends.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per query.  Sub-packages:

* ``sources``   -- declared schemas, file readers and writers, raw table access
* ``functions`` -- column expressions (text, teams, money, fares, dates)
* ``operators`` -- reusable relational building blocks (band joins, fare
  averaging, fitted stays, top-k, surrogate ids, medians)
* ``plans``     -- end-to-end jobs: cleaning, itineraries, reports, quality
  checks, page extraction, search grids, models
* ``streaming`` -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
