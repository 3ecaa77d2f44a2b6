"""Whole jobs: read a folder of extracts, compose operators, return a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with the service's
defaults, so the same job runs on a laptop sample or a cluster-wide export.
"""
