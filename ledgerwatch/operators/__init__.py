"""DataFrame operators: typing, features, scoring, merging, checks and reports."""
