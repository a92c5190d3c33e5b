"""stellate: warehouse loading and retail analytics on Spark.

The package turns raw retail exports (flat customer, product and sales
tables) and nested documents (products, users, carts and a cart message
feed) into star, snowflake and document-derived dimensional models, and runs
the reports and analytics a data team builds on top of them.

Layout:

* ``functions`` - column expressions (null tokens, parsing, keys, casing).
* ``operators`` - reusable DataFrame operators (deduplication, lookups,
  flattening, cleansing, ordered sequences, global ranking).
* ``sources`` - readers, input and target schemas, and table sinks.
* ``plans`` - the load pipelines, reports and analytics built from them.
* ``streaming`` - Structured Streaming jobs over the cart feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
