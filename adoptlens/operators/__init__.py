"""DataFrame-to-DataFrame operators: the star schema, channel measures,
fiscal-cycle comparisons, quality checks, the adoption funnel and data
preparation."""
