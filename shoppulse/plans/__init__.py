"""Named queries.

Every query is a function ``(spark, data_dir, **params) -> DataFrame`` that
reads the raw tables below ``data_dir`` and returns a lazy plan.  Parameters
have defaults: a report date defaults to the last day with app logs, a search
keyword to the empty keyword (every sale line of the day).
"""
