"""Pipeline jobs. Each reads its persisted inputs, composes operators, and writes tables, models and reports."""
