"""Column expressions shared by the jobs: value parsing, money, calendars and
text normalisation."""
