"""Ready-made jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``daily_summary``, ``latest_media``, ``account_snapshots``, ``media_fetches``,
``account_groups``, ``report_log``) and returns a DataFrame.  Report
parameters (accounts, report Monday, periods) are keyword arguments whose
defaults describe a typical run.
"""
