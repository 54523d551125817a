"""The retail chain's jobs and reports, organized by subject area.

Plans take DataFrames or a ``RetailData``, plus their parameters. Each subject area's ``queries`` module
exposes them as functions of ``(spark, data_dir)`` with standard defaults for the branch and dates.
"""
