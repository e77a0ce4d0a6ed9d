"""Composed builds: the model graph, the daily full build and the incremental build."""
