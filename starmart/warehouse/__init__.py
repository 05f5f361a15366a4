"""The dimensions and facts of the workforce star schema, and the jobs that maintain them."""
