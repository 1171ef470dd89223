"""Premium, claim and profitability analytics for motor insurance books on Spark.

Operators in ``policybook.operators`` are functions from DataFrames to a lazy
DataFrame; ``policybook.sources`` reads and curates the raw feeds;
``policybook.plans`` holds ready-made reports and whole jobs; and
``policybook.streaming`` keeps curated tables and totals current from
streams of the same feeds.
"""
