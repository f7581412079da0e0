"""dropyard: order-fulfillment analytics for a drop-shipping back office, on Spark.

The package turns landed order feeds, catalog loads, worker reports and operator
clicks into keyed state tables (orders, lines, purchase tasks, products,
notifications, hidden lists) and computes the reports a store operator reads.

Layout:

* ``functions`` -- Column helpers (SKU normalization, JSON truthiness, HMAC, ids).
* ``sources``   -- explicit-schema readers and versioned table writers.
* ``operators`` -- pure DataFrame -> DataFrame operators, grouped by domain.
* ``plans``     -- end-to-end jobs over a data folder: read, run, write.
* ``streaming`` -- Structured Streaming jobs reusing the batch operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
