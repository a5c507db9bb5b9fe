"""DataFrame operators over the retail tables; each takes a dict of tables and returns DataFrames."""
