"""DataFrame operators: cleaning, star schema, checks, reports and the scale helpers they use."""
