"""DataFrame-to-DataFrame operations on people, facts, keyed tables and change logs."""
