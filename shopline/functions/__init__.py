"""Column helpers shared by the operators: text matching, ids and exact arithmetic."""
