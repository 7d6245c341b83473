"""mercato: a Spark-native marketplace warehouse.

Raw marketplace extracts (customers, orders, order lines, payments, reviews,
products, category translations, sellers) arrive as all-text tables.  mercato
cleans and types them, checks them, loads a star schema (four dimensions, two
facts and an order-to-customer bridge) and answers business questions over it.

Everything is expressed with the DataFrame API so that Catalyst can push
filters and projections into the Parquet scans and plan the shuffles.

Packages:

* ``mercato.functions``  column expressions (cleansing, parsing, calendar, measures)
* ``mercato.sources``    staging readers, CSV staging and the versioned table store
* ``mercato.operators``  reusable table operators (keys, checks, windows, joins)
* ``mercato.plans``      warehouse loads, reports, data-quality jobs and models
* ``mercato.streaming``  Structured Streaming jobs over arriving extracts
"""

__version__ = "0.1.0"
