"""DataFrame operators shared by the jobs: type casting, naming, aggregations, and skew-safe primitives."""
