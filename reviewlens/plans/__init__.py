"""Jobs of (spark, data_dir): load the tables a question needs and answer it.

Each job uses the operator defaults of the original command set (for example
the top 4 products, the top 100 words) and, where one exists, a DuckDB
statement beside it that states the same result for testing.
"""
