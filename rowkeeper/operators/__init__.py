"""DataFrame operators: relational steps, integrity rules, ids and loads."""
