"""Secrets in whole texts, judged by who else holds the same value.

Three fixed patterns find assignments, access keys and long hex strings. Beyond them, every long
run of letters and digits mixed is a candidate, unless the whole of it reads as words. The candidates' hashes are counted over the whole
corpus by distinct repositories and owners: a value that several owners hold is a copied example,
one that stays with few owners is taken for a live credential and reported as ``owned``. Owners
alone decide: a key that its owner pasted into thousands of repositories still opens the owner's
door. The repositories are counted beside them, to show how far a value has spread.

All work is SQL functions. Positions count code points from 0; an end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import stored

#: The kinds in the order that breaks ties, each with its pattern and the group that is the value.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{12,}", 0),
    "hex": (r"[0-9a-f]{32,}", 0),
    "owned": (r"[A-Za-z0-9+/_=-]{20,}", 0),
}
LEAST_ASSIGNED = 8
#: What a candidate holds beside its length: a digit and a letter.
MIXED = r"^(?=.*[0-9])(?=.*[A-Za-z])"
#: Words are long runs of letters, and pairs of letters that are frequent in European languages
#: start at a third of the value's places or more. In random values they start at about one in 17.
LONG_WORD = r"[A-Za-z]{12}"
FREQUENT_PAIRS = ("(?i)(?=th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le"
                  "|ve|co|me|de|hi|ri|ro|ic|ne|ea|ra|ce|li|ch|ll|be|ma|si|om|ur|ca|el|ta|la|ns|di|ec|et|un|tr)")
KINDS = tuple(PATTERNS)
MASK = "[SECRET]"
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def matches(text: Column, kind: str) -> Column:
    """Leftmost matches that don't overlap, as ``(start, kind, end, value)`` structs."""
    pattern, group = PATTERNS[kind]
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    between = F.split(text, pattern, -1)
    empty = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["0"])
        end = begin + F.length(piece["1"])
        match = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), piece["2"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

    # The arrays are folded over as one, so that the pattern runs once a text and not at every step.
    pieces = F.slice(F.arrays_zip(between, whole, value), F.lit(1), F.size(whole))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda done: done["found"])).otherwise(empty)


def candidate(value: Column) -> Column:
    """Whether a long run may be a key: letters and digits mixed that don't read as words."""
    words = value.rlike(LONG_WORD) & (F.regexp_count(value, F.lit(FREQUENT_PAIRS)) * 3 >= F.length(value))
    return value.rlike(MIXED) & ~words


def apart(runs: Column, base: Column) -> Column:
    """The runs that overlap no base span, found in one pass over both by start."""
    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("end"), none.alias("last"), none.alias("kept"))

    def step(done: Column, span: Column) -> Column:
        is_run = span["kind"] == KINDS.index("owned")
        free = F.when(span["start"] >= done["end"], F.array(span)).otherwise(none)
        # The last run stands until a base span starts inside it; the next run confirms it.
        still = F.filter(done["last"], lambda r: r["end"] <= span["start"])
        return F.struct(F.when(is_run, done["end"]).otherwise(F.greatest(done["end"], span["end"])).alias("end"),
                        F.when(is_run, free).otherwise(still).alias("last"),
                        F.when(is_run, F.concat(done["kept"], done["last"])).otherwise(done["kept"]).alias("kept"))

    kept = F.aggregate(F.array_sort(F.concat(base, runs)), start, step, lambda done: F.concat(done["kept"], done["last"]))
    return F.when(F.size(runs) > 0, kept).otherwise(none)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, parted by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def number_of(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind)))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", most_owners: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``base`` and ``spans`` arrays.

    ``spans`` holds the base spans and the ``owned`` ones: candidates outside all base spans that
    at most ``most_owners`` owners hold. ``copied`` counts the spans whose value more owners
    hold; ``owners`` and ``repositories`` are the most that hold one of the row's values. A NULL
    text is empty; a NULL owner or repository counts for none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(matches(whole, "assign"), lambda s: F.length(s["value"]) >= LEAST_ASSIGNED)
    base = F.concat(assigned, matches(whole, "access"), matches(whole, "hex"))
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.col(repository).alias("repository"), F.col(owner).alias("owner"), base.alias("base"),
                        F.filter(matches(whole, "owned"), lambda s: candidate(s["value"])).alias("runs"))
    found = stored(found.withColumn("runs", apart(F.col("runs"), F.col("base"))))
    held = (found.select("row", "repository", "owner", F.explode(F.concat("base", "runs")).alias("span"))
            .withColumn("value", F.sha2("span.value", 256)))
    owners = (held.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")))
    judged = (held.join(owners, "value").groupBy("row")
              .agg(F.collect_list(F.when((F.col("span.kind") == KINDS.index("owned")) & (F.col("owners") <= most_owners), F.col("span"))).alias("owned"),
                   F.count_if(F.col("owners") > most_owners).alias("copied"),
                   F.max("owners").alias("owners"), F.max("repositories").alias("repositories")))
    spans = F.concat("base", F.coalesce("owned", F.array().cast(SPANS)))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("copied", "owners", "repositories")]
    return found.join(judged, "row", "left").select("doc_id", "text_hash", "base", spans.alias("spans"), *counts)


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """The documents with every found span replaced by ``MASK``; all rows and columns stay."""
    found = (find_secrets(docs, doc_id, text, doc_id, owner).where(F.size("spans") > 0)
             .groupBy(F.struct("doc_id", "text_hash").alias("_key")).agg(F.first("spans").alias("_spans")))
    whole = F.col(text)

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        ahead = F.concat(done["text"], F.substring(whole, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        return F.struct(F.when(fresh, ahead).otherwise(done["text"]).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    masked = F.aggregate(F.array_sort("_spans"), F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
                         lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.length(whole))))
    key = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    met = docs.withColumn("_own", key).join(found, F.col("_own") == F.col("_key"), "left")
    return met.withColumn(text, F.when(F.col("_key").isNull(), whole).otherwise(masked)).select(*docs.columns)


def documents_secrets(spark, folder: str) -> DataFrame:
    """Secrets of the whole table ``documents``: each document is a repository, its source the owner."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [number_of("base", kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size("base")).cast("bigint").alias("n_owned"), "copied", "owners", "repositories")
