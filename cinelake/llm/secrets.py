"""Secret scanning that weighs how widely a credential is copied.

Patterns find candidates in whole texts. A credential that only one owner has is
likely live; one that many owners have is an example copied from a manual. So the
hashes of all candidates are counted over distinct repositories and owners of the
whole corpus, and every candidate gets its verdict from these counts.

Everything is a column expression or a join: texts stay inside Spark's own operators,
and of a secret only its hash is ever stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.rows import stored

#: kind -> (pattern, group that holds the credential, least characters of that group).
#: Hexadecimal runs and access keys state their least length in the pattern, which finds
#: the same matches as a filter afterwards would.
KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

#: A credential seen with this many owners, or in this many repositories, is an example copied
#: from somewhere and not a live one.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20

_MATCHES = (
    "array<struct<before:int,length:int,held:int,bytes_before:int,bytes_length:int,bytes_held:int,hash:string>>"
)


def _matches_of(text: Column, kind: str) -> Column:
    """Matches of one kind in turn, each with its length and that of the text before it.

    Splitting at a pattern gives the text between its matches. Lengths are in code points and
    in bytes; ``held`` is the part of a match that holds the credential.
    """
    pattern, group, _ = KINDS[kind]
    between = F.split(text, pattern, -1)
    matched = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.slice(between, 1, F.size(matched)).alias("gap"), matched.alias("match"), held.alias("held"))
    found = F.transform(parts, lambda part: F.struct(
        *(F.length(part[c]) for c in ("gap", "match", "held")), *(F.octet_length(part[c]) for c in ("gap", "match", "held")),
        F.sha2(part["held"], 256),
    )).cast(_MATCHES)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_MATCHES))


def find_matches(text: Column) -> Column:
    """The matches of every kind, one array each."""
    return F.array(*[_matches_of(text, kind) for kind in KINDS])


def placed_candidates(found: DataFrame) -> DataFrame:
    """A row for each candidate of rows ``(row, repository, owner, matches)``, with its place.

    Running sums of the lengths give the places, so the work grows with the number of
    matches also where one text has very many.
    """
    each = (
        found.where(F.exists("matches", lambda kind: F.size(kind) > 0))
        .select("row", "repository", "owner", F.posexplode("matches").alias("rank", "parts"))
        .select("row", "repository", "owner", "rank", F.posexplode("parts").alias("nth", "part"))
        .select("row", "repository", "owner", "rank", "nth", "part.*")
    )
    so_far = Window.partitionBy("row", "rank").orderBy("nth")
    each = each.withColumn("end", F.sum(F.col("before") + F.col("length")).over(so_far)).withColumn(
        "bytes_end", F.sum(F.col("bytes_before") + F.col("bytes_length")).over(so_far)
    )
    kinds = F.array(*map(F.lit, KINDS))
    least = F.array(*(F.lit(least) for _, _, least in KINDS.values()))
    return each.where(F.col("held") >= F.get(least, F.col("rank"))).select(
        "row", "repository", "owner", "rank", F.get(kinds, F.col("rank")).alias("kind"),
        (F.col("end") - F.col("length")).alias("start"), "end", (F.col("bytes_end") - F.col("bytes_held")).alias("from_byte"),
        F.col("bytes_end").alias("to_byte"), "hash",
    )


def may_hold_secrets(text: Column) -> Column:
    """True where any pattern matches; false for null texts."""
    return F.coalesce(reduce(Column.__or__, [text.rlike(p) for p, _, _ in KINDS.values()]), F.lit(False))


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def ownership(candidates: DataFrame) -> DataFrame:
    """``(hash, n_repositories, n_owners)`` from rows of ``(hash, repository, owner)``.

    Counted in three steps, each combined before its shuffle, so a credential that a
    third of all rows hold arrives as one row per task and owner.
    """
    repositories = candidates.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("rows"))
    owners = repositories.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("hash").agg(
        F.sum("repositories").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners")
    )


def judged_candidates(found: DataFrame, example_owners: int, example_repositories: int) -> DataFrame:
    """:func:`placed_candidates` with ``n_repositories``, ``n_owners`` and whether each looks live."""
    each = placed_candidates(found)
    live = (F.col("n_owners") < example_owners) & (F.col("n_repositories") < example_repositories)
    return each.join(ownership(each), "hash").withColumn("live", live)


def scan_secrets(
    docs: DataFrame, repository: Column, owner: Column, key: str = "doc_id", text: str = "text",
    example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Candidates of every row of ``docs`` and which of them look live.

    Returns ``key``, the number of candidates of each kind (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` (hash of the written candidates), ``spans`` (all
    candidates as ``kind:start:end`` in code points, by start), ``live_spans`` (those
    with fewer than ``example_owners`` owners and ``example_repositories`` repositories in all
    of ``docs``), ``n_live``, and ``candidates``, which has both counts for each. A null
    text has no candidates; a null owner or repository counts as one more owner or
    repository. Repeated rows each get a row; other columns are left out.
    """
    found = stored(
        docs.select(
            F.col(key).alias("key"), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
            find_matches(F.coalesce(F.col(text), F.lit(""))).alias("matches"), F.monotonically_increasing_id().alias("row"),
        ),
        "secrets",
    )
    candidate = F.struct("start", "rank", "kind", "end", "n_repositories", "n_owners", "live")
    each = judged_candidates(found, example_owners, example_repositories).groupBy("row").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS),
        F.array_sort(F.collect_list(candidate)).alias("candidates"),
    )
    spans = F.coalesce(written(F.col("candidates")), F.lit(""))
    live = F.filter("candidates", lambda c: c["live"])
    return found.select("key", "row").join(each, "row", "left").select(
        F.col("key").alias(key),
        *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
        F.coalesce(written(live), F.lit("")).alias("live_spans"),
        F.coalesce(F.size(live), F.lit(0)).cast("long").alias("n_live"),
        F.transform("candidates", lambda c: c.dropFields("rank")).alias("candidates"),
    )


def redact_live(
    docs: DataFrame, repository: Column, owner: Column, text: str = "text", mark: str = "<secret>",
    example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mark``.

    Only the credential goes; the words before it and widely copied examples stay. Credentials
    that overlap get one mark. Rows without candidates pass through without a shuffle.
    """
    suspect = may_hold_secrets(F.col(text))
    held = stored(
        docs.where(suspect).select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
            repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
            find_matches(F.col(text)).alias("matches"), F.monotonically_increasing_id().alias("row"),
        ),
        "suspects",
    )
    live = judged_candidates(held.drop("doc"), example_owners, example_repositories).where("live")
    earlier = Window.partitionBy("row").orderBy("from_byte", "to_byte").rowsBetween(Window.unboundedPreceding, -1)
    # What stays before each credential; positions in bytes can be cut out without counting signs.
    cuts = live.withColumn("kept_from", F.coalesce(F.max("to_byte").over(earlier), F.lit(0))).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(
            F.col("from_byte") >= F.col("kept_from"), F.struct("kept_from", (F.col("from_byte") - F.col("kept_from")).alias("size"))
        ))).alias("cuts"), F.max("to_byte").alias("rest_from"),
    )
    piece = lambda body, start, size: F.substring(body, (start + 1).cast("int"), size.cast("int")).cast("string")

    def redacted(body: Column) -> Column:
        kept = F.transform("cuts", lambda c: F.concat(piece(body, c["kept_from"], c["size"]), F.lit(mark)))
        return F.concat(F.concat_ws("", kept), piece(body, F.col("rest_from"), F.octet_length(body) - F.col("rest_from")))

    # The text is bound to a lambda's variable, or it would be copied whole for every piece.
    body = F.col("doc")[text]
    rewritten = F.when(F.col("cuts").isNull(), body).otherwise(F.transform(F.array(body.cast("binary")), redacted)[0])
    judged = held.select("row", "doc").join(cuts, "row", "left")
    clean = docs.where(~suspect)
    return clean.unionByName(
        judged.select(*[rewritten.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
    )
