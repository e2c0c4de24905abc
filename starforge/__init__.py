"""starforge: a Spark-native e-commerce star-schema builder, profiler and warehouse loader.

The library reads raw marketplace extracts (customers, geolocation, orders, items,
payments, reviews, products, sellers and a category translation table), cleans them,
builds a sales star schema with gap-free surrogate keys, checks its keys and types,
and loads it into a file or JDBC warehouse. Every step is a DataFrame transformation
that Spark plans, partitions and shuffles; nothing is collected to the driver except
counts and small reports.
"""

__version__ = "0.1.0"
