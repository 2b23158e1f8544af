"""Publishing jobs: silver and gold zone tables from typed rows, and their names.

Tables are replaced whole and all at once (see :mod:`cinelake.sources.states`), so a rerun or a
run restarted after a stop ends exactly as one clean run. The dimensions are taken from gold
ratings read back, so they always match the fact table written in the same run. Customers
who were erased from the lake stay out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import gold, refine
from cinelake.schemas import RATINGS_COLUMNS, STORED_TABLES
from cinelake.sources import catalog as catalog_source
from cinelake.sources import states, zones

SILVER = "silver"
GOLD = "gold"

SILVER_TABLES = ("processed_netflix", "netflix_movie_title", "amazon_final")
GOLD_TABLES = ("ratings", "customer", "movies")


def _switched(spark: SparkSession, root: str, parts: dict[str, str]) -> DataFrame:
    """Replaces these tables by one part each; returns (table_name, row_count) per table.

    The lake's files count as not loaded then, so the next refresh takes all of them.
    """
    state = states.current(spark, root)
    state.pop("loaded_files", None)
    states.switch(spark, root, {**state, **{name: [part] for name, part in parts.items()}})
    counts = [(name, states.read_parts(spark, root, name, [part]).count()) for name, part in parts.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_silver_tables(
    block_ratings: DataFrame, catalog: DataFrame, amazon: DataFrame, root: str
) -> DataFrame:
    """Write the three silver tables; returns (table_name, row_count) per table."""
    spark = block_ratings.sparkSession
    states.clear_foreign(spark, root, states.current(spark, root))
    block_ratings, amazon = states.without_erased(spark, root, block_ratings, amazon)
    rows = zip(SILVER_TABLES, (block_ratings, catalog, amazon), strict=True)
    return _switched(spark, root, {name: states.write_part(df, root, name) for name, df in rows})


def publish_silver(
    rating_lines: DataFrame, title_lines: DataFrame, reviews: DataFrame, root: str
) -> DataFrame:
    """Silver tables straight from the raw line and review tables."""
    return publish_silver_tables(
        refine.parse_block_ratings(rating_lines),
        refine.type_title_catalog(title_lines),
        refine.normalize_reviews(reviews),
        root,
    )


def publish_gold_tables(ratings: DataFrame, root: str) -> DataFrame:
    """Write gold ratings and the dimensions of the ratings read back."""
    spark = ratings.sparkSession
    states.clear_foreign(spark, root, states.current(spark, root))
    (ratings,) = states.without_erased(spark, root, ratings)
    parts = {"ratings": states.write_part(gold.laid_out_by_date(ratings), root, "ratings")}
    written = states.read_parts(spark, root, "ratings", [parts["ratings"]])
    parts["customer"] = states.write_part(gold.customer_dimension(written), root, "customer")
    parts["movies"] = states.write_part(gold.movie_dimension(written), root, "movies")
    return _switched(spark, root, parts)


def write_partitioned_ratings(ratings: DataFrame, root: str) -> DataFrame:
    """Gold ratings partitioned by source, so a source filter reads one folder.

    Rows of one source come together first, over as many tasks as their size asks for: a task
    sorts its rows by source when it writes, and so never has many to hold.
    Returns the table read back; ``source`` comes back as the last column.
    """
    spark = ratings.sparkSession
    states.clear_foreign(spark, root, states.current(spark, root))
    (kept,) = states.without_erased(spark, root, ratings)
    part = states.write_part(kept.hint("rebalance", "source"), root, "ratings", partition_by=["source"])
    _switched(spark, root, {"ratings": part})
    return states.read_parts(spark, root, "ratings", [part]).select(*ratings.columns)


def stored_ratings(spark: SparkSession, root: str) -> DataFrame | None:
    """Gold ratings of the newest state of the lake at ``root``; None if it has none."""
    parts = states.current(spark, root).get("ratings")
    return parts and states.read_parts(spark, root, "ratings", parts).select(*RATINGS_COLUMNS)


def register_gold_tables(spark: SparkSession, database: str, root: str,
                         database_location: str | None = None) -> DataFrame:
    """Make gold ratings, customer and movies queryable by name; returns the ratings.

    The names always show the lake's newest state, with the columns of each table.
    """
    queries = {}
    for name in GOLD_TABLES:
        columns = RATINGS_COLUMNS if name == "ratings" else STORED_TABLES[name][1].names
        files = catalog_source.parquet_at(zones.table_path(root, GOLD, name))
        queries[name] = (
            f"SELECT {', '.join(columns)} FROM {files} WHERE {states.PART} IN ({states.newest_parts_sql(root, name)})"
        )
    catalog_source.register_views(spark, database, queries, database_location)
    return spark.table(f"{catalog_source.quoted(database)}.ratings")


# Reference SQL: row counts of the three silver tables.
PUBLISH_SILVER_SQL = refine.SILVER_CTE_SQL + """
SELECT 'processed_netflix' AS table_name, COUNT(*) AS row_count FROM block_ratings
UNION ALL SELECT 'netflix_movie_title', COUNT(*) FROM catalog
UNION ALL SELECT 'amazon_final', COUNT(*) FROM amazon
"""

# Reference SQL: row counts of the three gold tables.
PUBLISH_GOLD_SQL = gold.RATINGS_CTE_SQL + """
SELECT 'ratings' AS table_name, COUNT(*) AS row_count FROM ratings
UNION ALL SELECT 'customer', COUNT(*) FROM (SELECT DISTINCT customer_id FROM ratings)
UNION ALL SELECT 'movies', COUNT(*) FROM (SELECT DISTINCT movie_id, title FROM ratings)
"""
