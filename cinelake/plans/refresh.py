"""Refresh jobs: raw landing folders to silver and gold tables, and what keeps them right.

Each job writes its rows as new parts of the tables and then switches the lake to a state
that lists them (see :mod:`cinelake.sources.states`). Readers find all tables of one state at
every moment, and a job that is run again after a stop starts from the last complete one.

Stored ratings know the raw file that they come from, by a key. Jobs that correct, erase or
retitle some ratings copy only the parts that hold such rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.parsing import whole_number
from cinelake.operators.bags import bag_changes
from cinelake.operators.materialize import checkpointed
from cinelake.plans import gold, refine
from cinelake.plans.publish import register_gold_tables
from cinelake.schemas import FILE_KEY, LOADED_FILE_SCHEMA, RATINGS_COLUMNS, STORED_TABLES
from cinelake.sources import landing, states

RATING_FILES = "netflix/combined_data_*.txt"
TITLE_FILES = "netflix/movie_titles*.csv"
REVIEW_FOLDER = "amazon"

#: Load checks of :func:`checked_refresh` and the limits that a delivery must keep.
MOST_BAD_LINES = 0.05
LEAST_ROWS = 0.5

TYPE_OF_FILE_LIST = "path string, length bigint, modified timestamp, kind string"


def _raw_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """The rating files and review exports that are there, with their kind."""
    raw = raw_root.rstrip("/")
    listed = spark.createDataFrame([], TYPE_OF_FILE_LIST)
    for pattern, kind in ((f"{raw}/{RATING_FILES}", "rating"), (f"{raw}/{REVIEW_FOLDER}/*", "review")):
        try:
            listed = listed.unionByName(landing.list_files(spark, pattern).withColumn("kind", F.lit(kind)))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return listed


def _raw_catalog(spark: SparkSession, raw_root: str) -> DataFrame:
    titles = landing.read_title_csv(spark, f"{raw_root.rstrip('/')}/{TITLE_FILES}")
    return refine.type_title_columns(titles, "c0", "c1", "c2")


def _parsed(spark: SparkSession, lake: str, files: list) -> tuple[DataFrame, DataFrame]:
    """Silver rows of raw files, without those of erased customers."""
    paths = {kind: [landing.exactly(f["path"]) for f in files if f["kind"] == kind] for kind in ("rating", "review")}
    block, amazon = (spark.createDataFrame([], STORED_TABLES[t][1]) for t in ("processed_netflix", "amazon_final"))
    if paths["rating"]:
        block = landing.parse_raw_block_lines(landing.read_block_lines(spark, paths["rating"]), with_file=True)
    if paths["review"]:
        reviews = landing.read_review_tsv(spark, paths["review"], with_file=True)
        amazon = refine.normalize_reviews(reviews, keep=[FILE_KEY])
    block, amazon = states.without_erased(spark, lake, block, amazon)
    return block, amazon


def _file_records(spark: SparkSession, files: list) -> DataFrame:
    """The files as they will be remembered, with the digests of their lines."""
    if not files:
        return spark.createDataFrame([], LOADED_FILE_SCHEMA)
    return spark.createDataFrame(files, TYPE_OF_FILE_LIST).join(landing.content_digests(spark, [landing.exactly(f["path"]) for f in files]), "path", "left")


class _Change:
    """A lake's next state in the making: reads the present one and collects new parts."""

    def __init__(self, spark: SparkSession, lake: str, afresh: bool = False):
        self.spark, self.lake = spark, lake
        state = states.current(spark, lake)
        states.clear_foreign(spark, lake, state)
        # Tables that another job published don't know their files.
        self.present = {} if afresh or "loaded_files" not in state else state
        self.tables = {name: list(parts) for name, parts in self.present.items()}

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The table, or some parts of it, with this change so far as it is written."""
        return states.read_parts(self.spark, self.lake, name, self.tables.get(name, []) if parts is None else parts)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Stores rows that come to a table and returns them as stored."""
        rows = gold.laid_out_by_date(rows) if name == "ratings" else rows
        part = states.write_part(rows, self.lake, name)
        self.tables.setdefault(name, []).append(part)
        return self.read(name, [part])

    def replace(self, name: str, rows: DataFrame) -> None:
        """All rows of a table anew."""
        self.tables[name] = []
        self.add(name, rows)

    def exchange(self, name: str, key: Column, gone: DataFrame, rows: DataFrame | None = None) -> None:
        """Takes out the rows whose ``key`` is in ``gone`` (one column) and adds ``rows``.

        Only parts that hold such rows are written again.
        """
        gone = gone.toDF("_key")
        # Names of parts only.
        found = self.read(name).withColumn("_key", key).join(gone, "_key", "left_semi").select(states.PART).distinct()
        touched = [row[states.PART] for row in found.collect()]
        columns = STORED_TABLES[name][1].names
        kept = self.read(name, touched).withColumn("_key", key).join(gone, "_key", "left_anti").select(*columns)
        self.tables[name] = [part for part in self.tables[name] if part not in touched]
        if touched or rows is not None:
            self.add(name, kept if rows is None else kept.unionByName(rows.select(*columns)))

    def derive_dimensions(self, added: DataFrame | None = None) -> None:
        """Customers and movies of all ratings, or what ``added`` ratings bring if none went."""
        for name, derive in (("customer", gold.customer_dimension), ("movies", gold.movie_dimension)):
            if added is None:
                self.replace(name, derive(self.read("ratings")))
            else:
                self.add(name, derive(added).subtract(self.read(name).drop(states.PART)))

    def finish(self, database: str | None = None) -> DataFrame:
        """Switches the lake over, if anything has changed, and returns gold ratings."""
        if self.tables != self.present:
            states.switch(self.spark, self.lake, self.tables)
        if database:
            register_gold_tables(self.spark, database, self.lake)
        return self.read("ratings").select(*RATINGS_COLUMNS)


def _load(change: _Change, files: list) -> DataFrame:
    """Adds the files' rows to silver and gold; returns their ratings as stored."""
    block, amazon = _parsed(change.spark, change.lake, files)
    block, amazon = change.add("processed_netflix", block), change.add("amazon_final", amazon)
    enriched = gold.enrich_ratings(block, change.read("netflix_movie_title"), keep=[FILE_KEY])
    change.add("loaded_files", _file_records(change.spark, files))
    return change.add("ratings", gold.unify_ratings(enriched, amazon, keep=[FILE_KEY]))


def _load_all(spark: SparkSession, raw_root: str, lake_root: str) -> _Change:
    change = _Change(spark, lake_root, afresh=True)
    change.replace("netflix_movie_title", _raw_catalog(spark, raw_root))
    _load(change, _raw_files(spark, raw_root).collect())  # file names, never rows
    change.derive_dimensions()
    return change


def full_refresh(spark: SparkSession, raw_root: str, lake_root: str, database: str | None = None) -> DataFrame:
    """Raw folders to three silver and three gold tables; returns gold ratings read back.

    ``raw_root`` holds ``netflix/combined_data_*.txt``, ``netflix/movie_titles*.csv``
    and the ``amazon/`` review exports; tables go to ``<lake_root>/<zone>/tables/<name>``
    and replace earlier ones at once. With ``database`` the gold tables are registered by name.
    """
    return _load_all(spark, raw_root, lake_root).finish(database)


def checked_refresh(spark: SparkSession, raw_root: str, lake_root: str, most_bad_lines: float = MOST_BAD_LINES,
                    least_rows: float = LEAST_ROWS, database: str | None = None) -> DataFrame:
    """A full refresh that is published only if the delivery passes its checks.

    ``bad_lines`` is the share of rating lines that are rejected though a block is open;
    ``amazon_rows`` and ``netflix_rows`` compare each source's rows with the present ones. A
    share of nothing is null and passes. Returns ``check_name``, ``value``, ``passed``,
    ``published`` and ``gold_rows``, the gold ratings afterwards.
    """
    present = states.current(spark, lake_root)
    change = _load_all(spark, raw_root, lake_root)
    try:
        lines = landing.read_block_text(spark, f"{raw_root.rstrip('/')}/{RATING_FILES}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        lines = spark.createDataFrame([], "file string, line_no bigint, value string")
    bad = F.count_if((F.col("kind") == "rejected") & (F.col("reason") != "no_header"))
    rejected, read = refine.classify_block_lines(lines).agg(bad, F.count(F.lit(1))).first()
    before = states.read_parts(spark, lake_root, "ratings", present.get("ratings", []))
    rows = [dict(df.groupBy("source").count().collect()) for df in (before, change.read("ratings"))]
    checks = [("bad_lines", rejected / read if read else None)]
    for source in ("amazon", "netflix"):
        held = rows[0].get(source, 0)
        checks.append((f"{source}_rows", rows[1].get(source, 0) / held if held else None))
    limits = {"bad_lines": lambda value: value <= most_bad_lines}
    passed = [value is None or limits.get(name, lambda v: v >= least_rows)(value) for name, value in checks]
    if all(passed):
        change.finish(database)
    else:
        states.clean(spark, lake_root, present)
    total = sum((rows[1] if all(passed) else rows[0]).values())
    return spark.createDataFrame(
        [(name, value, ok, all(passed), total) for (name, value), ok in zip(checks, passed, strict=True)],
        "check_name string, value double, passed boolean, published boolean, gold_rows bigint",
    )


def incremental_refresh(spark: SparkSession, raw_root: str, lake_root: str,
                        database: str | None = None) -> DataFrame:
    """Load new raw files into silver and gold and return all gold ratings.

    Folders are those of :func:`full_refresh`. The catalogue is reread whole; where it has
    changed, stored ratings get its titles and years. The dimensions gain what is new. A run
    with neither new files nor a changed catalogue writes nothing. Tables that another job
    wrote are replaced.
    """
    change = _Change(spark, lake_root)
    if not change.present:
        return full_refresh(spark, raw_root, lake_root, database)
    loaded = change.read("loaded_files").select("path")
    files = _raw_files(spark, raw_root).join(loaded, "path", "left_anti").collect()  # file names, never rows
    retitled = _retitle(change, _raw_catalog(spark, raw_root))
    added = _load(change, files) if files else None
    if retitled or files:
        change.derive_dimensions(None if retitled else added)
    return change.finish(database)


def _retitle(change: _Change, catalog: DataFrame) -> bool:
    """Replaces the catalogue and the ratings of movies whose entries differ in it.

    These are built from silver. Tells whether there were any differences.
    """
    stored = change.read("netflix_movie_title").drop(states.PART)
    differing = checkpointed(bag_changes(stored, catalog).select("movie_id").distinct())
    if differing.isEmpty():
        return False
    change.replace("netflix_movie_title", catalog)
    movies = differing.where(F.col("movie_id").isNotNull())
    of_movie = F.when(F.col("source") == "netflix", whole_number("movie_id"))
    block = change.read("processed_netflix").withColumn("_movie", whole_number("movie_id"))
    block = block.join(movies.toDF("_movie"), "_movie", "left_semi")
    rows = gold.enrich_ratings(block, change.read("netflix_movie_title"), keep=[FILE_KEY])
    change.exchange("ratings", of_movie, movies, rows)
    return True


def apply_catalog_changes(spark: SparkSession, lake_root: str, catalog: DataFrame,
                          database: str | None = None) -> DataFrame:
    """Bring a refreshed lake's titles and years up to date with a new ``catalog``.

    ``catalog`` is typed like silver ``netflix_movie_title`` and replaces it. Only stored
    tables are read. A movie that it lists twice doubles the movie's ratings; one that it
    lacks leaves them without title and year. Returns gold ratings.
    """
    change = _refreshed(spark, lake_root)
    if _retitle(change, catalog):
        change.derive_dimensions()
    return change.finish(database)


def _refreshed(spark: SparkSession, lake_root: str) -> _Change:
    change = _Change(spark, lake_root)
    if not change.present:
        raise ValueError(f"no refresh has loaded files into {lake_root}")
    return change


def reload_corrected_files(spark: SparkSession, raw_root: str, lake_root: str,
                           database: str | None = None) -> DataFrame:
    """Replace the rows of raw files that were delivered again with other content.

    A file that is as long and as old as when it was loaded is taken as unchanged; of others
    the lines are compared by digest. Files not loaded so far are left to the next
    refresh, and rows of files that are gone stay. Returns gold ratings.
    """
    change = _refreshed(spark, lake_root)
    loaded = change.read("loaded_files").select("path", *(F.col(c).alias(f"_{c}") for c in ("length", "modified", "digest")))
    present = _raw_files(spark, raw_root)
    newer = (F.col("length") != F.col("_length")) | (F.col("modified") != F.col("_modified"))
    # File names here and below, never rows.
    candidates = present.join(loaded, "path").where(newer).select(present.columns).collect()
    digests = _file_records(spark, candidates).join(loaded, "path")
    changed = {row["path"] for row in digests.where(~F.col("digest").eqNullSafe(F.col("_digest"))).collect()}
    files = [file for file in candidates if file["path"] in changed]
    if files:
        # Spark doesn't know how few they are and would sort all stored rows by file to find theirs.
        paths = F.broadcast(spark.createDataFrame([(path,) for path in sorted(changed)], "path string"))
        for name in ("processed_netflix", "amazon_final", "ratings"):
            change.exchange(name, F.col(FILE_KEY), paths.select(F.xxhash64("path")))
        change.exchange("loaded_files", F.col("path"), paths)
        _load(change, files)
        change.derive_dimensions()
    return change.finish(database)


def erase_customers(spark: SparkSession, lake_root: str, customers: DataFrame) -> DataFrame:
    """Delete ``customers`` (their ``customer_id``) from a refreshed lake; returns gold ratings.

    The ids are recorded first, so that no later job brings them back. A run repeated after a
    stop ends in the same state. Rows without a customer id stay.
    """
    change = _refreshed(spark, lake_root)
    states.record_erased(spark, lake_root, customers)
    erased = states.erased_customers(spark, lake_root)
    for name in ("processed_netflix", "amazon_final", "ratings"):
        change.exchange(name, F.col("customer_id"), erased)
    change.derive_dimensions()
    return change.finish()
