"""Secrets in texts, with credentials that consist of several parts.

Three kinds of secrets are reported wherever they stand: assigned values,
access keys and long hexadecimal numbers.  Account names, keys in base 64 and
endpoints are too common to report alone.  Each is reported only where a part
that completes it stands within ``SCOPE`` characters: a key completes an
account name or an endpoint, and each of these completes a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlit.llm.rows import bind, running_sums
from starlit.session import shared_dir

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs of 18 and 16 characters or more: a shorter one cannot hold a longer one.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Parts that count only beside others.
ENDPOINT = r"""https?://[^\s"'<>]{4,}"""
CODE = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{16,}={0,2}"
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")
SCOPE = 200


def _spans(text: Column, pattern: str) -> Column:
    """``start, end, value`` of each match; start and end in code points."""

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
        ends = running_sums(F.zip_with(gaps, found, lambda gap, value: (F.length(gap) + F.length(value)).cast("long")))
        return F.zip_with(ends, found, lambda end, value: F.struct((end - F.length(value)).cast("int").alias("start"), end.cast("int").alias("end"), value.alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def _kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _written(spans: Column) -> Column:
    """kind:start:end of each span, by start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``doc_id, base, linked`` for each document: arrays of ``start, kind, end``.

    ``base`` are the spans of the three kinds that count alone, ``linked``
    those that count beside others; ``kind`` is the place in ``KINDS``.  A null
    text is empty.  Repeated rows are reported each, and equal texts get equal
    spans.  Very long texts are searched whole, in time that grows with their
    length and number of matches.  An empty input gives an empty result.
    """
    shared_dir(docs.sparkSession)
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias("doc_id"), value.alias("text"))
    long_value = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12
    code = _spans(F.col("text"), CODE)
    has = lambda s, pattern: s["value"].rlike(pattern)
    account = lambda s: has(s, "^[A-Z0-9]{16,32}$") & has(s, "[0-9]") & has(s, "[A-Z]") & ~has(s, "^AKIA")
    secret = lambda s: has(s, "^.{32,}$") & has(s, "[0-9]") & has(s, "[A-Z]") & has(s, "[a-z]")
    base = F.concat(_kind(F.filter(_spans(F.col("text"), ASSIGN), long_value), 0), _kind(_spans(F.col("text"), ACCESS), 1), _kind(_spans(F.col("text"), HEX), 2))
    parts = rows.select("doc_id", "text", base.alias("base"), code.alias("code")).select(
        "doc_id", "text", "base", F.concat(_kind(F.filter("code", account), 3), _kind(F.filter("code", secret), 4), _kind(_spans(F.col("text"), ENDPOINT), 5)).alias("weak")
    )
    # Texts that may hold linked parts go by their digest: equal ones are linked once.
    may_link = (F.size("weak") > 0) & (F.size("weak") + F.size("base") > 1)
    found = parts.select("doc_id", "base", F.when(may_link, F.col("weak")).alias("weak"), F.when(may_link, F.sha2("text", 256)).alias("digest")).checkpoint()
    linked = link_parts(found.where("digest is not null").select("digest", F.concat("base", "weak").alias("parts")), scope)
    alone = F.concat(F.lit("-"), F.hex(F.xxhash64("doc_id")))  # spreads the rows that have nothing to look up
    return found.join(linked, F.coalesce("digest", alone) == F.col("of_digest"), "left").select(
        "doc_id", "base", F.coalesce("linked", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("linked")
    )


def link_parts(texts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``of_digest, linked``: the weak parts of each text that have a completing part near them.

    An interval join: each part stands in all stretches of ``scope`` characters
    that it covers, and is looked up from those and the two beside.  What counts
    is the gap from the end of one part to the start of the next.
    """
    part = texts.groupBy("digest").agg(F.first("parts").alias("parts")).select("digest", F.explode("parts").alias("part"))
    stretches = lambda beside: F.explode(F.sequence(F.floor(F.col("part.start") / scope) - beside, F.floor(F.col("part.end") / scope) + beside))
    is_key = F.col("part.kind").isin(0, 2, 4)
    weak = part.where("part.kind >= 3").select("digest", "part", is_key.alias("is_key"), stretches(1).alias("near"))
    other = part.select(F.col("digest").alias("in_digest"), F.col("part").alias("other"), is_key.alias("other_key"), stretches(0).alias("stretch"))
    gap = F.greatest("part.start", "other.start") - F.least("part.end", "other.end")
    complete = weak.join(
        other,
        (F.col("digest") == F.col("in_digest")) & (F.col("near") == F.col("stretch")) & (F.col("is_key") != F.col("other_key")) & (gap <= scope),
        "left_semi",
    )
    return complete.groupBy(F.col("digest").alias("of_digest")).agg(F.collect_set("part").alias("linked"))


def secret_summary(found: DataFrame) -> DataFrame:
    """Counts and positions of what ``find_secrets`` returned, as text; positions end exclusively."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", "linked")).alias("spans"),
    )
