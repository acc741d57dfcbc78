"""Batch jobs. Each reads and validates its inputs, writes its outputs and returns the main one."""
