"""Routines that run inside tasks, on chunks whose size is already bounded."""
