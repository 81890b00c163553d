"""Conversion attribution: the platform's recorded attribution and models that allocate credit.

A path is the set of cleaned impressions that share a conversion id, regardless of user or flags.
"""
