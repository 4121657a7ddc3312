"""Composed jobs: chains of operators that build feature tables, training
sets and reports, and the entry points that run them over a folder of tables."""
