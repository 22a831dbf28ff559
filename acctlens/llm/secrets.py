"""Find credentials in texts, also those whose parts only mean something together.

Three kinds of span are secrets by themselves: an assignment to a telling name
(``assign``), an access key id (``access``) and a long hexadecimal string (``hex``).
Three more are weak: an unnamed random string (``blob``), a login name (``login``) and
the address of a service (``endpoint``).  They fill texts that leak nothing, so a weak
part is reported only when its complement stands within ``scope`` characters in the same
document: a blob next to an identifier, a login next to a secret, an endpoint next to both.

Parts are matched to their neighbours by one sweep over each document's parts in order,
an interval join that never forms the pairs.  Everything runs as Spark expressions.

Positions count code points and ends are exclusive.  A null text is an empty one.  Rows
that repeat an id and a text get the same result; ids may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Names of assigned secrets, in either case, then the value.
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
BLOB = r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{32,}"
LOGIN = r"""(?i:\b(?:user_?name|user|login|client_?id|account_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[^\x00-\x20"'<>]{4,}"""

#: Kinds in their order of listing, each with its pattern and the part it plays.
KINDS = (("assign", ASSIGN, "secret"), ("access", ACCESS, "identifier"), ("hex", HEX, "secret"),
         ("blob", BLOB, "secret"), ("login", LOGIN, "identifier"), ("endpoint", ENDPOINT, "endpoint"))
STRONG = ("assign", "access", "hex")
LEAST_ASSIGNED = 6


def _key() -> Column:
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def parts(docs: DataFrame) -> DataFrame:
    """Every match of every kind: ``_key, kind, rank, role, start, end``.

    Matches are leftmost and do not overlap within a kind.  Their positions are running
    sums over the matches and the stretches of text between them.
    """
    text = F.col("text")
    found = []
    for rank, (kind, pattern, role) in enumerate(KINDS):
        value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if kind == "assign" else 0))
        # split() keeps the text before each match and, last, the text after all of them
        found.append(F.when(text.rlike(pattern), F.struct(
            F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), F.lit(role).alias("role"),
            F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("len"),
                         F.transform(value, F.length).alias("value")).alias("all"))))
    hits = (docs.select(_key().alias("_key"), F.explode(F.array(*found)).alias("hit"))
            .where("hit is not null")
            .select("_key", "hit.kind", "hit.rank", "hit.role", F.posexplode("hit.all").alias("i", "m"))
            .where("m.len is not null")
            .dropDuplicates(["_key", "kind", "i"]))
    before = Window.partitionBy("_key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.len")).over(before)
    return (hits.withColumn("end", end).withColumn("start", F.col("end") - F.col("m.len"))
            .where((F.col("kind") != "assign") | (F.col("m.value") >= LEAST_ASSIGNED))
            .select("_key", "kind", "rank", "role", "start", "end"))


def link(found: DataFrame, scope: int = 200) -> DataFrame:
    """Keep strong parts, and weak ones whose complement lies within ``scope`` characters."""
    order = Window.partitionBy("_key").orderBy("start", "rank", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    strong = F.col("kind").isin(*STRONG)

    def near(role: str) -> Column:
        has = F.col("role") == role
        return F.coalesce((F.col("start") - F.max(F.when(has, F.col("end"))).over(before) <= scope)
                          | (F.min(F.when(has, F.col("start"))).over(after) - F.col("end") <= scope), F.lit(False))

    # a blob within an assignment or another secret is no part of its own
    covered = F.coalesce(F.max(F.when(strong, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    seen = found.withColumns({"_identifier": near("identifier"), "_secret": near("secret"), "_covered": covered})
    return seen.where(strong | (~F.col("_covered") & F.expr(
        "case kind when 'blob' then _identifier when 'login' then _secret "
        "when 'endpoint' then _identifier and _secret end"))).select(*found.columns)


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """All spans of each document: ``doc_id``, counts and digests of the strong ones, all spans as text.

    ``spans`` and the digest ``base_sha256`` list ``kind:start:end`` by start, then kind.
    Documents without a secret have zero counts and empty lists.
    """
    def listed(only_strong: bool) -> Column:
        item = F.struct("start", "rank", "end", "kind")
        items = F.sort_array(F.collect_list(F.when(F.col("kind").isin(*STRONG), item) if only_strong else item))
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    spans = link(parts(docs), scope).groupBy("_key").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in STRONG],
        listed(True).alias("_base"), listed(False).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_key.doc_id")) & (F.col("_hash") == F.col("_key.text_hash"))
    return rows.join(spans, same, "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in STRONG],
        F.sha2(F.coalesce("_base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))


def mask_secrets(docs: DataFrame, scope: int = 200, mask: str = "[secret]") -> DataFrame:
    """The documents with every reported span replaced by ``mask``; all rows and columns stay."""
    spans = (link(parts(docs), scope).groupBy("_key")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans")))
    packed = docs.select(F.struct("*").alias("_doc"))   # columns of any name stay apart
    text = F.col("_doc.text")
    same = F.col("_doc.doc_id").eqNullSafe(F.col("_key.doc_id")) & (F.xxhash64(text) == F.col("_key.text_hash"))
    # Overlapping spans become one: the text between spans starts where all earlier ones have ended.
    step = F.aggregate(
        "_spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc.at, s.end).alias("at"),
            F.when(s.start >= acc.at, F.concat(
                acc.out, F.substring(text, (acc.at + 1).cast("int"), (s.start - acc.at).cast("int")),
                F.lit(mask))).otherwise(acc.out).alias("out")),
        lambda acc: F.concat(acc.out, F.substring(text, (acc.at + 1).cast("int"), F.lit(2147483647))))
    masked = F.when(F.col("_spans").isNull(), text).otherwise(step)
    return (packed.join(spans, same, "left")
            .select(F.col("_doc").withField("text", masked).alias("_doc")).select("_doc.*"))
