"""Scalar expressions shared by the staging, mart and check jobs.

Each helper returns SQL text so the same rule can back a persistent catalog
view, and a ``Column`` twin for DataFrame code.  All are built-in Spark
expressions and stay inside whole-stage code generation.
"""
