"""The marketplace model: silver cleaning, gold star schema, checks and reports."""
