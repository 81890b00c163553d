"""Campaign analytics: performance, spend, audiences, returns and budgets.

Impressions with a null campaign are grouped as one campaign unless a function documents otherwise.
"""
