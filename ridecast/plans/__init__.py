"""Composed jobs: whole runs with gates and quarantines, and named jobs over a table folder."""
