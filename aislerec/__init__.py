"""Shopper-interaction analytics and product recommendation on Spark.

The package turns raw storefront data (historical ratings, posted shopper
events, sign-ups, trigger-topic records, profile documents and stored
recommendation lists) into the tables a shop needs: a deduplicated catalog,
a per-key interaction ledger, refresh triggers, routed top-N recommendations
and retrained collaborative-filtering models.

Layout:

* ``sources``    -- declared schemas, table readers, the trigger-topic codec
                     and versioned table / model storage.
* ``functions``  -- column expressions (text rules, id parsing, vector math).
* ``operators``  -- DataFrame-to-DataFrame operators, all users at once.
* ``plans``      -- jobs over a folder of tables: read, run operators, write.
* ``streaming``  -- Structured Streaming versions of the online chain.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
