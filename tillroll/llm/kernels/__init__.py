"""Vectorised array kernels that a task applies to one size-bounded chunk of rows at a time."""
