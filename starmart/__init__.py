"""starmart: a dimensional warehouse and OLAP reporting engine on Spark.

The library audits and cleans operational tables, builds star schemas at a
summary grain (level 2) and a detail grain (level 0), and answers reports with
labelled cubes and rollups, rankings, top-k, running totals and moving
averages.  Every step is a function from DataFrames to DataFrames built on
``pyspark.sql.functions``; the airline warehouse in :mod:`starmart.plans` is
the worked application.

Sub-packages:

``sources``    declared source schemas, checked readers and table publishing
``functions``  column expressions: bands, labels, date keys, amount format
``operators``  generic table operators: deletes and updates as filters and
               projections, null-aware anti joins, either-endpoint joins,
               pre-aggregated cubes and rollups, ranks and moving windows
``plans``      the airline warehouse: cleaning, dimensions, facts, reports
               and the end-to-end jobs
``streaming``  incremental maintenance of the detail facts and the versioned
               membership dimension
"""

__version__ = "0.1.0"
