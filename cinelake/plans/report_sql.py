"""The twelve reports as Spark SQL over a registered gold database.

Reports in :mod:`cinelake.plans.reports` are DataFrame functions; these are the same
questions written as SQL over ``<database>.ratings`` (see
:func:`cinelake.plans.publish.register_gold_tables`), for analysts who query the
lake by name. They follow the same rules: exact titles, ties broken by the key
ascending with nulls last, and latest-day means rounded half up to two decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_NOT_IN = """
WITH t AS (
  SELECT title, bool_or(ranking IN (4, 5)) AS well_rated, bool_or(source = '{source}') AS in_source
  FROM {db}.ratings GROUP BY title
)
SELECT title FROM t
WHERE well_rated
  AND (NOT coalesce((SELECT bool_or(in_source) FROM t), false)
       OR (NOT coalesce((SELECT bool_or(in_source AND title IS NULL) FROM t), false)
           AND title IS NOT NULL AND NOT in_source))
"""

_LATEST_COUNT = """
WITH d AS (
  SELECT date, COUNT(DISTINCT title) AS n FROM {db}.ratings
  WHERE source = '{source}' AND date IS NOT NULL GROUP BY date
)
SELECT coalesce(max_by(n, date), 0) AS recent_film_count FROM d
"""

_LATEST_BEST = """
SELECT title, SUM(ranking) AS total_weighted_ranking, COUNT(*) AS total_count,
       CAST(ROUND(CAST(SUM(ranking) AS DECIMAL(20,0)) / CAST(COUNT(*) AS DECIMAL(20,0)), 2) AS DECIMAL(20,2))
         AS weighted_average
FROM {db}.ratings
WHERE source = '{source}' AND date = (SELECT MAX(date) FROM {db}.ratings WHERE source = '{source}')
GROUP BY title HAVING weighted_average >= 4.50
ORDER BY total_weighted_ranking DESC, weighted_average DESC, title ASC NULLS LAST
LIMIT 10
"""

# The reports by name; {db} is the database holding the gold tables.
REPORT_SQL = {
    "catalog_size": """
SELECT source, COUNT(DISTINCT title) AS movie_count FROM {db}.ratings GROUP BY source
""",
    "catalog_overlap": """
WITH t AS (
  SELECT title, bool_or(source = 'amazon') AS in_amazon, bool_or(source = 'netflix') AS in_netflix
  FROM {db}.ratings GROUP BY title
),
c AS (SELECT count_if(in_amazon) AS a, count_if(in_amazon AND in_netflix AND title IS NOT NULL) AS s FROM t)
SELECT CASE WHEN a = 0 THEN NULL ELSE CAST((20000 * s + a) DIV (2 * a) AS DOUBLE) / 100 END
       AS percent_available_on_netflix
FROM c
""",
    "rating_gap": """
WITH t AS (
  SELECT source, title, CAST(SUM(ranking) AS DECIMAL(38,0)) AS s, CAST(COUNT(ranking) AS DECIMAL(38,0)) AS n
  FROM {db}.ratings GROUP BY source, title HAVING COUNT(ranking) > 0
),
u AS (SELECT source, 2000000000000 * s + n AS a, 2 * n AS d FROM t),
m AS (
  SELECT source, CAST(SUM(CAST((a - pmod(a, d)) / d AS DECIMAL(38,0))) AS DOUBLE) / 1e12 / COUNT(*) AS mean
  FROM u GROUP BY source
)
SELECT ABS(MAX(mean) FILTER (WHERE source = 'amazon') - MAX(mean) FILTER (WHERE source = 'netflix')) AS difference
FROM m
""",
    "top_release_year": """
SELECT year, COUNT(DISTINCT title) AS film_count FROM {db}.ratings WHERE source = 'netflix'
GROUP BY year ORDER BY film_count DESC, year ASC NULLS LAST LIMIT 1
""",
    "missing_from_amazon": _NOT_IN.replace("{source}", "amazon"),
    "missing_from_netflix": _NOT_IN.replace("{source}", "netflix"),
    "most_reviewed": """
SELECT title, COUNT(*) AS review_count FROM {db}.ratings
GROUP BY title ORDER BY review_count DESC, title ASC NULLS LAST LIMIT 10
""",
    "top_customers": """
WITH c AS (
  SELECT source, customer_id, COUNT(DISTINCT title) AS product_count FROM {db}.ratings
  WHERE source IN ('amazon', 'netflix') GROUP BY source, customer_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY product_count DESC, customer_id ASC NULLS LAST) AS rn
  FROM c
)
SELECT CASE source WHEN 'amazon' THEN 'Amazon' ELSE 'Netflix' END AS platform, customer_id, product_count
FROM r WHERE rn <= 5
""",
    "latest_count_amazon": _LATEST_COUNT.replace("{source}", "amazon"),
    "latest_best_amazon": _LATEST_BEST.replace("{source}", "amazon"),
    "latest_count_netflix": _LATEST_COUNT.replace("{source}", "netflix"),
    "latest_best_netflix": _LATEST_BEST.replace("{source}", "netflix"),
}


def run_report(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Run report ``name`` of :data:`REPORT_SQL` against ``database``."""
    quoted = "`" + database.replace("`", "``") + "`"
    return spark.sql(REPORT_SQL[name].replace("{db}", quoted))
