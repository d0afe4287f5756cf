"""sluice: a Spark-native sales warehouse.

Raw CSV exports of a CRM and an ERP are loaded into a raw (bronze) layer,
cleansed into a clean (silver) layer and published as a star schema (gold):
a customer dimension, a product dimension and a sales fact.  Data-quality
checks, reports and incremental and streaming loads work on the same layers.

Every job is a DataFrame plan: Catalyst pushes filters and prunes columns,
aggregations combine map-side, and the few operators that need a global
order (surrogate keys, ranks) or that meet hot keys split their work so that
no single task holds a large share of the rows.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
