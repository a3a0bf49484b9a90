"""routenet: cleaning, integrity checks and analytics for airline route networks on Spark.

Five raw feeds (countries, airports, airlines, aircraft types and routes) are cleaned
into six typed tables plus four reject reports, checked for keys and references before
they are published, and then queried: busiest airports, country rankings, country pairs,
airline reach, one-stop reachability and whole-graph measures such as components and rank.

Everything runs as DataFrame / SQL plans, so Catalyst and adaptive execution choose the
physical strategy.  The package is organised as:

* ``functions``  column expressions (text clean-up, number parsing, percentages)
* ``sources``    feed readers, CSV export/load and all-or-nothing publishing
* ``operators``  generic building blocks (ordered dedup, gap-free numbering, joins, graphs)
* ``plans``      the cleaning jobs, integrity checks, profiles and network analytics
* ``streaming``  Structured Streaming route cleaning with a quarantine side output
* ``jobs``       one ``(spark, feed_dir)`` entry point per published query
"""

__version__ = "0.1.0"
