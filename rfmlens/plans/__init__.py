"""Jobs: read whole tables, compose operators, publish results."""
