"""Business rules, implemented as DataFrame transformations.

They are shared by batch stages, merges, streams and reports, so each rule is defined once.
"""
