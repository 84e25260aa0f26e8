"""Batch jobs: each reads its inputs, applies operators, writes its outputs and reports counts."""
