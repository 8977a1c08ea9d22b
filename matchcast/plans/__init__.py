"""Batch jobs: each composes operators into one plan per output and writes it."""
