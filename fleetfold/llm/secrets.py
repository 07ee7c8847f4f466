"""Secrets in text, and whose they are.

Three kinds are found by pattern alone. Other long tokens that mix letters and digits are only
candidates. The hashes of both are counted over the whole corpus by distinct repositories and owners,
however a token is written in each place. A token that many owners share is an example that was copied
around; one that belongs to a single owner looks like a live credential. What a pattern finds is a
finding either way; a candidate is one only if it looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..session import new_run_dir

# An assigned password or key; its value is the second group.
ASSIGNED = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Runs that are long enough to count: an access key id of 20 characters, 24 hexadecimal digits.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex")

# A candidate is a run of these characters, 20 or more with a digit among them, that changes from
# digits to letters at least three times.
_TOKEN = "A-Za-z0-9+/_=-"
CANDIDATE = rf"(?<![{_TOKEN}])(?=[A-Za-z+/_=-]*+[0-9])[{_TOKEN}]{{20,}}+"
MIXED = r"(?<![0-9])(?:[0-9]++[A-Za-z]++[^0-9]*+){3}"

MASK = "[secret]"
_SPAN = "array<struct<start:bigint,kind:int,stop:bigint,value:string>>"


def _spans(text: Column, pattern: str, kind: int, least: int = 0) -> Column:
    """Start, kind, end and value of the pattern's matches from left to right, in code points.

    What lies between the matches comes from splitting by the pattern, so a match starts where
    the pieces and matches before it end. ``least``: smallest length of the second group.
    """
    regex = F.lit(pattern)
    value = F.regexp_extract_all(text, regex, 2 if least else 0)
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, regex, 0).alias("match"), value.alias("value"))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("found"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.char_length(step["gap"])
        stop = start + F.coalesce(F.char_length(step["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"),
                        step["value"].alias("value"))
        enough = step["match"].isNotNull() & (F.char_length(step["value"]) >= least)
        return F.struct(stop.alias("at"), F.when(enough, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(steps, begin, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, comma-joined."""
    names = F.array(*(F.lit(k) for k in (*KINDS, "owned")))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def find_spans(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """``doc_id, text_key, repository, owner, base, candidates`` of every row of ``docs``: spans
    found by pattern, and candidates, which may overlap them. ``text_key`` is the text's digest."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(_spans(text, ASSIGNED, 0, 6), _spans(text, ACCESS_KEY, 1), _spans(text, HEXADECIMAL, 2))
    mixed = F.filter(_spans(text, CANDIDATE, 3), lambda c: c["value"].rlike(MIXED))
    return (docs.select(F.col("doc_id").cast("bigint"), F.sha2(text.cast("binary"), 256).alias("text_key"),
                        F.col(repository).cast("string").alias("repository"),
                        F.col(owner).cast("string").alias("owner"), base.alias("base"),
                        mixed.alias("candidates")))


def ownership(found: DataFrame) -> DataFrame:
    """Per token ``hash``, the number of distinct ``repositories`` and ``owners`` it occurs in.
    ``found``: ``hash, repository, owner``; a null one counts as one more."""
    once = found.groupBy("hash", "repository", "owner").agg(F.count(F.lit(1)).alias("n"))
    owners = once.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("hash").agg(F.sum("repositories").alias("repositories"),
                                      F.count(F.lit(1)).alias("owners"))


def _tokens(found: DataFrame, spans: Column, *columns: str) -> DataFrame:
    """``columns, span, hash`` of each span. A full stop that ends a value is the sentence's."""
    return (found.select(*columns, F.explode(spans).alias("span"))
            .withColumn("hash", F.sha2(F.rtrim("span.value", F.lit(".")).cast("binary"), 256)))


def _judged(found: DataFrame, owners: DataFrame, most_owners: int) -> DataFrame:
    """``text_key, owned, n_copied, n_base_live, n_base_copied, most_repositories`` per text with
    tokens. Candidates that overlap a span found by pattern are left out."""
    def alone(c: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < c["stop"]) & (c["start"] < b["stop"]))

    few, candidate = F.col("owners") <= most_owners, F.col("span.kind") == len(KINDS)
    return (_tokens(found, F.concat("base", F.filter("candidates", alone)), "text_key").distinct()
            .join(owners, "hash").groupBy("text_key")
            .agg(F.collect_list(F.when(few & candidate, F.col("span"))).alias("owned"),
                 F.count_if(~few & candidate).alias("n_copied"),
                 F.count_if(few & ~candidate).alias("n_base_live"),
                 F.count_if(~few & ~candidate).alias("n_base_copied"),
                 F.max("repositories").alias("most_repositories")))


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source",
                 most_owners: int = 1) -> DataFrame:
    """Find secrets in every text of ``docs`` (``doc_id``, ``text`` and the named columns).

    Returns one row per document: ``doc_id, text_key, base, owned, n_copied, n_base_live,
    n_base_copied, most_repositories``: spans found by pattern, candidates with at most
    ``most_owners`` owners in the corpus, and the number of other candidates; how many of the spans
    found by pattern have at most so many owners, and how many have more; and in how many
    repositories the most widespread token of the text occurs. Null counts as empty text, without
    spans. Equal texts have equal findings, so null and repeated ids need no care.
    """
    folder = new_run_dir(docs.sparkSession, "secrets")
    find_spans(docs, repository, owner).write.parquet(f"{folder}/spans")
    found = docs.sparkSession.read.parquet(f"{folder}/spans")
    some = found.where((F.size("base") > 0) | (F.size("candidates") > 0))
    # Both are stored, so that the joins know their size and can split a token or text that is everywhere.
    ownership(_tokens(some, F.concat("base", "candidates"), "repository", "owner")).write.parquet(f"{folder}/owners")
    _judged(some, docs.sparkSession.read.parquet(f"{folder}/owners"), most_owners).write.parquet(f"{folder}/judged")
    judged = docs.sparkSession.read.parquet(f"{folder}/judged")
    counts = ("n_copied", "n_base_live", "n_base_copied", "most_repositories")
    return (found.drop("candidates", "repository", "owner").join(judged, "text_key", "left")
            .withColumns({"owned": F.coalesce("owned", F.array().cast(_SPAN)),
                          **{name: F.coalesce(name, F.lit(0)) for name in counts}}))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Counts per kind and the spans' places: ``doc_id, n_assign, n_access, n_hex, base_sha256,
    spans, n_owned, n_copied, n_base_live, n_base_copied, most_repositories``."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("bigint")
    return find_secrets(docs).select(
        "doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("base", "owned")).alias("spans"),
        F.size("owned").cast("bigint").alias("n_owned"), "n_copied",
        "n_base_live", "n_base_copied", "most_repositories")


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping ones, replaced by a mark."""
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(MASK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(
        text, (state["at"] + 1).cast("int"), F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), begin, step, rest)).otherwise(text)


def mask_secrets(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay."""
    found = (find_secrets(docs, repository, owner).where((F.size("base") > 0) | (F.size("owned") > 0))
             .groupBy("text_key").agg(F.first(F.concat("base", "owned")).alias("_spans")))
    key = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return (docs.withColumn("text_key", key).join(found, "text_key", "left")
            .withColumn("text", _masked(F.col("text"), F.col("_spans"))).select(docs.columns))
