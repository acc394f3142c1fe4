"""logmeter: usage metering of web services from their access logs, on Spark.

The package parses access logs, classifies each request into a service by
ordered URL rules, attributes it to an API token or to the endpoints that
users registered for the client address, and keeps hourly, daily, monthly
and yearly totals of requests, billable units and bytes. Reports, price
lists and data-quality checks are DataFrame functions over those totals.

Layout:

* ``functions``  column expressions (log format, calendar periods, colours)
* ``sources``    table readers and writers (Parquet store, text logs, CSV/TSV)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs (bulk import, daily increment, named reports)
* ``streaming``  Structured Streaming import and rollup maintenance
"""

__version__ = "0.1.0"
