"""Document fingerprints by consistent weighted sampling, in SQL functions only.

A document is a set of words weighted by how often each occurs. Each of the
``SAMPLES`` samples is drawn from all of them: every word has a hash for each
level from 1 to its weight, and the word and level with the least hash win. Two
documents keep the same word at the same level with a probability equal to the
generalised Jaccard similarity of their weights: the sum of the smaller weights
over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ruleweave.llm.text import saved

SAMPLES = 64
#: Characters of a sample in a fingerprint; all are zeros for a text without words.
WIDTH = 4
WORD_GAP = r"[ \t\n\x0B\f\r]+"


def fingerprints(texts: DataFrame, keys: list[str], text_column: str) -> DataFrame:
    """``keys`` and ``fingerprint`` for each text that has a word. The keys
    must tell the texts apart; no shuffle is needed where they are together.

    Words are counted within their row: sorted, equal words stand together, and
    a word's weight is the distance from its first place to the next word's. A
    task so holds one text's words, not those of all its texts."""
    words = F.transform(F.array_remove(F.split(text_column, WORD_GAP), ""), lambda word: F.xxhash64(word))
    ordered = texts.select(*keys, F.sort_array(words).alias("words"))
    placed = ordered.select(*keys, "words", F.expr("array_compact(transform(words, (word, i) -> if(i = 0 OR word <> words[i - 1], i, NULL)))").alias("firsts"))
    weighted = placed.select(*keys, F.expr("inline(transform(firsts, (i, k) -> struct(words[i] AS word, coalesce(get(firsts, k + 1), size(words)) - i AS weight)))"))
    levels = weighted.select(*keys, "word", F.explode(F.sequence(F.lit(1).cast("long"), F.col("weight").cast("long"))).alias("level"))
    hashed = levels.select(*keys, F.xxhash64("word", "level").alias("hash"))
    least = hashed.groupBy(*keys).agg(F.array(*[F.min(F.xxhash64(F.lit(k), "hash")) for k in range(SAMPLES)]).alias("least"))
    written = F.expr(f"array_join(transform(least, h -> lpad(hex(pmod(h, 65535L) + 1), {WIDTH}, '0')), '')")
    return least.select(*keys, F.lower(written).alias("fingerprint"))


def likeness(first: str, second: str) -> Column:
    """The share of equal samples: 0 to 1, and 1 for two documents without words."""
    a, b = (f"substring({c}, k * {WIDTH} + 1, {WIDTH})" for c in (first, second))
    return F.expr(f"size(filter(sequence(0, {SAMPLES - 1}), k -> {a} = {b})) / {SAMPLES}")


def following(ids: DataFrame) -> DataFrame:
    """``ids`` (distinct ``id``) with ``next_id``, the next smaller id; the
    largest follows the smallest. Ids are ordered in ranges, one per task, and
    one row per range links each to the next."""
    ranged = saved(ids.repartitionByRange("id").withColumn("range", F.spark_partition_id()), "id_ranges")
    tops = ranged.groupBy("range").agg(F.max("id").alias("top"))
    below = tops.select("range", F.coalesce(F.lag("top").over(Window.orderBy("range")), F.max("top").over(Window.partitionBy())).alias("top_below"))
    within = F.lead("id").over(Window.partitionBy("range").orderBy(F.desc("id")))
    return ranged.withColumn("next_id", within).join(F.broadcast(below), "range").withColumn("next_id", F.coalesce("next_id", "top_below")).drop("range", "top_below")


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each document beside an edited copy and its neighbour.

    The edited copy has its last half replaced by as much of the beginning of
    the next document in descending order of ids (all of it, if shorter); the
    largest id follows the smallest. Returns ``id_column``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness of the document to its edited copy (``near_edited``) and to the
    next document (``near_next``).

    NULL texts count as empty; texts without words have a fingerprint of
    zeros. Rows that repeat an id are one document, with the largest text.
    Rows with a NULL id have no place in the order and are left out.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).where("id IS NOT NULL").groupBy("id").agg(F.max("text").alias("text"))
    lengths = documents.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max(F.coalesce(F.length(text_column), F.lit(0))).alias("n"))
    order = saved(following(lengths), "next_documents")
    heads = texts.join(order.select(F.col("next_id").alias("id"), F.col("id").alias("before"), F.floor(F.col("n") / 2).cast("int").alias("half")), "id").select(
        F.col("before").alias("id"), F.expr("substring(text, 1, half)").alias("head"))
    n = F.length("text")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.expr("substring(head, 1, cast(floor(length(text) / 2) as int))"))
    both = texts.join(heads, "id").select("id", "text", edited.alias("edited"))
    versions = both.select("id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    marks = fingerprints(versions, ["id", "version"], "text")
    none = F.lit("0" * WIDTH * SAMPLES)
    paired = marks.groupBy("id").agg(F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"), F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))
    marked = saved(both.select("id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")).join(paired, "id", "left").select(
        "id", "n_chars", F.unhex("edited_sha256").alias("sha"), F.unhex(F.coalesce("fingerprint", none)).alias("own"), F.unhex(F.coalesce("edited_fingerprint", none)).alias("other")), "fingerprints")
    following_marks = marked.select(F.col("id").alias("next_id"), F.lower(F.hex("own")).alias("next_fingerprint"))
    result = marked.join(order.select("id", "next_id"), "id").join(following_marks, "next_id").select(
        F.col("id").alias(id_column), "n_chars", F.lower(F.hex("sha")).alias("edited_sha256"), F.lower(F.hex("own")).alias("fingerprint"),
        F.lower(F.hex("other")).alias("edited_fingerprint"), "next_fingerprint")
    return result.withColumn("near_edited", likeness("fingerprint", "edited_fingerprint")).withColumn("near_next", likeness("fingerprint", "next_fingerprint")).drop("next_fingerprint")
