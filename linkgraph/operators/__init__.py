"""DataFrame-to-DataFrame operators: staging, merge, scoring, reports and skew-safe helpers."""
