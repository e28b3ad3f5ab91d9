"""Pipelines that orchestrate multiple stages of the library."""
