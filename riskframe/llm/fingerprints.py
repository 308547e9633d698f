"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so sketches of texts of
any length are samples of the same part of the range: they can be merged by union and compared for
containment even when one text is a thousand times longer. Short texts would keep almost nothing, so
each sketch also keeps its smallest `LEAST` hashes; it is then complete up to its own bound, and two
sketches are compared below the lower of their bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import Stage, table

WIDTH = 5
#: One shingle in SCALE is kept.
SCALE = 16
LEAST = 32
#: Hashes are the upper 52 bits, so that they are non-negative and order as numbers.
RANGE = 1 << 52
ROWS_PER_TASK = 100_000


def shingle_hashes(text: Column, width: int = WIDTH) -> Column:
    """Sorted distinct hashes of the text's word shingles; a text of fewer words has one shingle."""
    words = F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(w, i + k) for k in range(width))), 12))

    hashes = F.transform(F.array(words), shingles)[0]
    return F.array_sort(F.array_distinct(hashes))


def sketch(text: Column, width: int = WIDTH, scale: int = SCALE, least: int = LEAST) -> Column:
    """The kept hashes of a text, ascending. An empty text has the sketch of an empty word sequence."""
    def kept(h: Column) -> Column:
        return F.slice(h, 1, F.greatest(F.size(F.filter(h, lambda x: x < RANGE // scale)), F.lit(least)))

    return F.transform(F.array(shingle_hashes(text, width)), kept)[0]


def bound(kept: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """Up to where a sketch holds all hashes of its text."""
    return F.when(F.size(kept) < least, F.lit(RANGE)).otherwise(F.greatest(F.element_at(kept, -1), F.lit(RANGE // scale - 1)))


def likeness(a: Column, b: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """Estimated Jaccard similarity of two texts from their sketches, 0 to 1."""
    def shared(x: Column, limit: Column) -> Column:
        return F.filter(x, lambda h: h <= limit)

    limit = F.least(bound(a, scale, least), bound(b, scale, least))
    both = F.size(F.array_intersect(shared(a, limit), shared(b, limit)))
    return F.coalesce(F.try_divide(both, F.size(shared(a, limit)) + F.size(shared(b, limit)) - both), F.lit(0.0))


def containment(a: Column, b: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """Estimated share of text a's shingles that text b holds too, 0 to 1."""
    limit = F.least(bound(a, scale, least), bound(b, scale, least))
    inside = F.filter(a, lambda h: h <= limit)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(inside, b)), F.size(inside)), F.lit(0.0))


def merged(a: Column, b: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """The sketch of two texts taken together (shingles across their joint aside)."""
    limit = F.least(bound(a, scale, least), bound(b, scale, least))
    return F.array_sort(F.filter(F.array_union(a, b), lambda h: h <= limit))


def as_text(kept: Column) -> Column:
    """A sketch as 13 hexadecimal digits a hash."""
    return F.array_join(F.transform(kept, lambda h: F.lower(F.lpad(F.hex(h), 13, "0"))), "")


def successors(docs: DataFrame, stage: Stage) -> DataFrame:
    """(doc_id, next_id) in ascending order of doc_id; the last one's next is the first.

    The keys are dealt into ranges and each range is ordered by itself. Only the first key of each
    range is looked up across ranges. Rows without a doc_id are left out; repeated ones count once.
    """
    keys = docs.select("doc_id").filter("doc_id is not null")
    parts = keys.count() // ROWS_PER_TASK + 1
    ranged = stage.write(keys.repartitionByRange(parts, "doc_id").withColumn("_part", F.spark_partition_id())).distinct()
    firsts = ranged.groupBy("_part").agg(F.min("doc_id").alias("_first"))
    ahead = firsts.select("_part", F.coalesce(F.lead("_first").over(Window.orderBy("_part")), F.min("_first").over(Window.partitionBy(F.lit(0)))).alias("_next"))
    order = Window.partitionBy("_part").orderBy("doc_id")
    return ranged.withColumn("_lead", F.lead("doc_id").over(order)).join(ahead, "_part").select("doc_id", F.coalesce("_lead", "_next").alias("next_id"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text, and estimate how alike they are.

    The edited text has the last quarter of the document's code points replaced by as many from the
    start of the next document. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the next document). Null texts are empty. Documents are joined by doc_id, so
    it must be unique: rows that share one are paired with each other's neighbours.
    """
    stage = Stage(spark, "fingerprints")
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"))
    order = successors(docs, stage)
    wanted = stage.write(order.join(sizes, "doc_id").select("next_id", F.col("doc_id").alias("for_id"), F.expr("n_chars div 4").alias("quarter")), keep=True)
    stage.close()
    sketched = docs.withColumn("kept", sketch(F.col("text")))
    heads = sketched.join(wanted, sketched.doc_id == wanted.next_id).select(
        "for_id", F.expr("substring(text, 1, cast(quarter as int))").alias("head"), F.col("kept").alias("next_kept"))
    edited = sketched.join(heads, sketched.doc_id == heads.for_id).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "kept", "next_kept",
        F.expr("concat(substring(text, 1, length(text) - length(text) div 4), head)").alias("edited"))
    out = edited.withColumn("edited_kept", sketch(F.col("edited")))
    return out.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("kept")).alias("fingerprint"), as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"), likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))
