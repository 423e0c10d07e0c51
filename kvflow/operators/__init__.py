"""DataFrame operators: map and reduce steps, jobs, and skew-resistant building blocks."""
