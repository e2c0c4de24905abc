"""Find secrets in texts and tell live ones from examples that everybody copies.

Patterns find candidates. A credential from documentation appears under many owners; a live one
stays with its owner. So the candidates' values are hashed, and each hash is counted over the
distinct documents and owners of the whole corpus. Patterns that are sure of themselves always
report; weaker ones (long mixed keys, passwords in addresses) report only what at most
``MAX_OWNERS`` owners hold.

Everything runs on DataFrame functions. Only candidates leave the scan, and counts are combined
before each shuffle, so a credential that a third of all documents copy is no hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.corpus import read_corpus_table, settle, text_or_empty

MAX_OWNERS = 2
MASK = "[secret]"
#: kind: pattern, group that holds the value, least length of that group, whether it always reports.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, True),
    "hex": (r"[0-9a-f]{16,}", 0, 16, True),
    "key": (r"[A-Za-z0-9_-]{24,}", 0, 24, False),
    "address": (r"://[^\s/:@]{1,64}:([^\s/:@]{6,128})@", 1, 6, False),
}
#: Some match of each kind that is long enough also matches here.
HINTS = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
         r"AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9_-]{24}|://[^\s/:@]{1,64}:[^\s/:@]{6,128}@")
ORDER = {kind: n for n, kind in enumerate(PATTERNS)}


def _matches(kind: str) -> Column:
    """All matches of a kind: gap before it, its length, its value. They follow one another."""
    pattern, group, _, _ = PATTERNS[kind]
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    wholes = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    zipped = F.arrays_zip(gaps.alias("gap"), wholes.alias("whole"), values.alias("value"))
    return F.transform(F.slice(zipped, 1, F.size(wholes)), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["gap"].alias("gap"), F.length(m["whole"]).alias("length"), m["value"].alias("value")))


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: document, owner, kind, span in code points, and value.

    ``docs`` has doc_id, text_key (which tells apart rows that share a doc_id), owner and text.
    """
    hinted = docs.where(reduce(Column.__or__, (F.col("text").rlike(hint) for hint in HINTS)))
    runs = (hinted.select("doc_id", "text_key", "owner", F.array(*map(_matches, PATTERNS)).alias("kinds"))
            .select("doc_id", "text_key", "owner", F.explode("kinds").alias("found"))
            .select("doc_id", "text_key", "owner", F.posexplode("found").alias("n", "match"))
            .select("doc_id", "text_key", "owner", "n", "match.*")
            .dropDuplicates(["doc_id", "text_key", "kind", "n"]))
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("n")
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    least = F.create_map(*(F.lit(x) for kind, (_, _, n, _) in PATTERNS.items() for x in (kind, n)))
    return (runs.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
            .where((F.length("value") >= least[F.col("kind")]) & ((F.col("kind") != "key") | mixed))
            .select("doc_id", "text_key", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value"))


def count_owners(candidates: DataFrame) -> DataFrame:
    """Per value hash, the distinct owners and documents that hold it."""
    return (candidates.groupBy("value_hash", "owner", "doc_id").agg(F.lit(1).alias("_1"))
            .groupBy("value_hash", "owner").agg(F.count("*").alias("_docs"))
            .groupBy("value_hash").agg(F.count("*").alias("n_owners"), F.sum("_docs").alias("n_documents")))


def scan_secrets(docs: DataFrame, owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text and an owner column), the secrets found in its text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the sure patterns; ``base_sha256`` hashes their
    spans and ``spans`` lists all spans, each as kind:start:end in code points, by start.
    ``n_live`` counts the spans whose value at most ``max_owners`` owners hold and ``live``
    has their places and values.

    Null and empty texts have no secrets. A null owner is an owner of its own. Rows that repeat a
    doc_id and text each get the same result. Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.col(owner).alias("owner"), text_or_empty().alias("text")).withColumn("text_key", F.xxhash64("text"))
    candidates = settle(find_candidates(keyed).withColumn("value_hash", F.sha2("value", 256)))
    judged = candidates.join(count_owners(candidates), "value_hash")
    base = F.col("kind").isin([kind for kind, (*_, sure) in PATTERNS.items() if sure])
    live = F.col("n_owners") <= max_owners
    order = F.create_map(*(F.lit(x) for item in ORDER.items() for x in item))
    span = F.struct("start", order[F.col("kind")].alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    joined = lambda spans: F.array_join(F.array_sort(spans)["span"], ",")
    per_doc = (judged.where(base | live).groupBy("doc_id", "text_key").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        joined(F.collect_list(F.when(base, span))).alias("base"), joined(F.collect_list(span)).alias("spans"),
        F.count_if(live).alias("n_live"), F.collect_set(F.when(live, F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), "value"))).alias("live")))
    counts = ["n_assign", "n_access", "n_hex"]
    rows = keyed.select("doc_id", "text_key").alias("d")
    return (rows.join(per_doc.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_key") == F.col("s.text_key")), "left")
            .select("d.doc_id", *(F.coalesce(n, F.lit(0)).alias(n) for n in counts),
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"),
                    F.coalesce("live", F.array().cast("array<struct<start: int, end: int, value: string>>")).alias("live"), "d.text_key"))


def _masked(text: Column, live: Column) -> Column:
    """``text`` with the value in each live span replaced; the same letters elsewhere stay."""
    def mask(done: Column, span: Column) -> Column:
        inside = F.substring(text, F.greatest(span["start"], done["at"]) + 1, F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["at"])))
        # Of a span that an earlier one overlaps, all that is left goes.
        hidden = F.when(span["start"] >= done["at"], F.replace(inside, span["value"], F.lit(MASK))).when(span["end"] > done["at"], F.lit(MASK)).otherwise("")
        between = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        return F.struct(F.concat(done["text"], between, hidden).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(F.array_sort(live), F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), mask,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``docs`` with the value of every live secret replaced by ``MASK``; all rows and columns stay.

    Null and empty texts stay as they are, and rows that repeat a doc_id and text are masked alike.
    """
    found = (scan_secrets(docs, owner).where("n_live > 0").select("doc_id", "text_key", "live")
             .dropDuplicates(["doc_id", "text_key"]).alias("s"))
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("s.text_key"))
    return (docs.alias("d").join(found, same, "left")
            .select(*(F.when(F.col("s.live").isNotNull(), _masked(F.col("d.text"), F.col("s.live")))
                      .otherwise(F.col("d.text")).alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns)))


def scan_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_secrets(read_corpus_table(spark, folder, "documents")).drop("live", "text_key")
