"""Entry points over a data directory, the layered refresh, and reference SQL for tests."""
