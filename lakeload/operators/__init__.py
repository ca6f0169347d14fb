"""DataFrame operators: mapping, contract checks, incremental filters and skew-safe helpers."""
