"""End-to-end jobs over the stored tables.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
dataset per table (``raw_facts``, ``concept_tags``, ``fact_docs``,
``ticker_map``, ``company_list``, ``watchlist``), and returns a DataFrame.
Modules also hold expected-result SQL (DuckDB dialect, tables registered as views
under their names) stating what a job returns, used by the tests.
"""
