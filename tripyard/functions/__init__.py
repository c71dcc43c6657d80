"""Scalar and aggregate expressions shared by the jobs and reports.

The helpers take and return Spark SQL strings. These compose with plain string formatting, and a wide
projection needs a single JVM call instead of one per operator.
"""
