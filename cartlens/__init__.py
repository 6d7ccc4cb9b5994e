"""Order and basket analytics on Spark: star schema, quality checks, KPIs, repurchase,
assortment, customer segments, retention, sliceable measures and usage-log reports."""
