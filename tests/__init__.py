"""Library tests, test data builders and comparison helpers."""
