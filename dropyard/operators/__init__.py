"""Pure DataFrame operators. Each takes DataFrames (and plain parameters) and
returns a DataFrame; none reads a clock, collects a table or writes."""
