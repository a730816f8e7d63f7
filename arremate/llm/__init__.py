"""Training-data operators: near-duplicates, tokens, filters, mixes and scores.

Every module holds one operator with a general interface (DataFrame in,
DataFrame out) and the job that applies it to a folder of tables.
"""
