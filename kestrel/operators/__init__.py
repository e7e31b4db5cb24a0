"""DataFrame-to-DataFrame transformations, one module per domain: tickets, ranking, messages,
orders, keyed tables, hash counters, flights, relational jobs, text and nested data."""
