"""The jobs, one module per kind of data: text, comments, pageviews, weather, logs,
orders, graph and ml."""
