"""Jobs of (spark, folder): load the tables, run an operator with its standard parameters."""
