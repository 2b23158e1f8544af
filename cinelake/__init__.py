"""cinelake: merge movie ratings from a subscription service and a retailer on Spark.

The library refines raw landing data (block-structured rating text, a headerless
title catalogue and tab-separated review exports) into typed silver tables and one
gold ``ratings`` fact table with customer and movie dimensions, and answers
catalogue and rating reports over it. Every step is a DataFrame transformation, so
Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
