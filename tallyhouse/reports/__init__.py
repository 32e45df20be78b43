"""Reports on receivables, revenue, products, customers and daily job runs.

Each report is a transformation of loaded tables, paired with a job that runs it on a directory of extracts.
"""
