"""Analyses of the logged cost per order (CPO): its distribution and predictive power.

CPO is a cost, never revenue. The sentinel value -1 is not filtered out of the calculations.
"""
