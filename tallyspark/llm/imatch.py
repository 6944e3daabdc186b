"""I-Match fingerprints: hashes of a document's characteristic terms.

Only terms within a band of inverse document frequency count: common words say nothing
about a document and rare ones change with every slip. The band's terms are dealt into
random subsets of the lexicon; a document's sorted distinct terms in each subset give one
hash. Texts that share most terms keep most hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.copies import sketched, terms, texts_in, weights

SUBSETS = 64
# A hash takes four hexadecimal digits of the fingerprint; a subset without terms gives "----".
_EMPTY = "----"


def lexicon(documents: DataFrame, low_idf: float, high_idf: float, text: str = "text") -> list[int]:
    """Hashes of the terms whose ln(texts / texts with the term) lies in the band.

    Copies and near copies count as one text, so a text keeps its characteristic terms
    however often it was copied. Texts without terms do not count. A term in the band is in
    at least exp(-high_idf) of all texts, so there are at most exp(high_idf) times as many of
    them as an average text has terms, whatever the number of texts.
    """
    rows = sketched(documents.select(terms(F.col(text)).alias("terms")).where(F.size("terms") > 0))
    weighed = weights(rows)
    total = weighed.agg(texts_in(F.col("n") * F.col("weight"))).first()[0]
    if not total:
        return []
    counts = (rows.join(weighed, ["low", "high"]).select(F.explode("terms").alias("term"), "weight")
              .groupBy("term").agg(texts_in(F.col("weight")).alias("n"))
              .where(F.col("n").between(total * math.exp(-high_idf), total * math.exp(-low_idf))))
    return sorted(r["term"] for r in counts.select("term").collect())


def signature(text: Column, known_terms: list[int]) -> Column:
    """One short hash per lexicon subset, as an array of SUBSETS strings.

    A text without a term of the lexicon is hashed by all its terms.
    """
    known = F.lit(known_terms).cast("array<bigint>") if known_terms else F.array().cast("array<bigint>")

    def subset_hash(chosen: Column) -> Column:
        digits = F.lpad(F.hex(F.pmod(F.xxhash64(chosen), F.lit(65536))), 4, "0")
        return F.when(F.size(chosen) == 0, _EMPTY).otherwise(F.lower(digits))

    # Lambda arguments are computed once; a plain column used inside a lambda is computed for every element.
    used = F.flatten(F.transform(F.array(terms(text)), lambda own: F.transform(
        F.array(F.array_intersect(own, known)), lambda found: F.sort_array(F.when(F.size(found) > 0, found).otherwise(own)))))
    subsets = F.transform(used, lambda own: F.transform(
        F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.filter(own, lambda t: F.pmod(t, F.lit(SUBSETS)) == k)))
    return F.transform(subsets[0], subset_hash)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes, among the subsets in which either text has terms (0 to 1).

    Two texts without any term are alike.
    """
    used = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a != _EMPTY) | (b != _EMPTY)), lambda u: u))
    same = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a != _EMPTY) & (a == b)), lambda e: e))
    return F.when(used == 0, 1.0).otherwise(same / used)


def with_next(documents: DataFrame, key: str, text: str, buckets: int = 2048) -> DataFrame:
    """(id, text, next_text, bucket, copied) by ascending key, the last followed by the first.

    Keys are cut at quantiles into buckets that are sorted by many tasks. The document that
    opens a bucket is copied to the end of the one before, so each bucket knows what follows
    its last document. Copies are marked, to be dropped once they have been looked at.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.where("id IS NOT NULL")
    shares = [i / buckets for i in range(1, buckets)]
    cuts, first = rows.agg(F.percentile_approx("id", shares, 100_000), F.min("id")).first()
    cuts = sorted({c for c in cuts or [] if c != first})
    openings = F.lit(cuts).cast("array<bigint>") if cuts else F.array().cast("array<bigint>")
    bucket = F.size(F.filter(openings, lambda cut: cut <= F.col("id")))
    opens = (F.col("bucket") > 0) & (F.get(openings, F.col("bucket") - 1) == F.col("id"))
    copy = (F.when(F.col("id") == first, F.struct(F.lit(len(cuts)).alias("bucket"), F.lit(1).alias("copied")))
            .when(opens, F.struct((F.col("bucket") - 1).alias("bucket"), F.lit(1).alias("copied"))))
    own = F.struct("bucket", F.lit(0).alias("copied"))
    rows = (rows.withColumn("bucket", bucket)
            .select("id", "text", F.explode(F.filter(F.array(own, copy), lambda place: place.isNotNull())).alias("at"))
            .select("id", "text", "at.*"))
    order = Window.partitionBy("bucket").orderBy("copied", "id", F.xxhash64("text"))
    return rows.withColumn("next_text", F.lead("text").over(order))


def compare_with_edits(documents: DataFrame, low_idf: float = 1.5, high_idf: float = 4.0, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Fingerprints of every text and of a half-replaced version of it.

    The edited text keeps the first half and goes on with the start of the next document
    (ascending key). Returns (key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next); a null text counts as empty, rows without a key are left out.
    """
    known = lexicon(documents, low_idf, high_idf, text)
    rows = with_next(documents, key, text)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    signed = (rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
              .select("id", "bucket", "copied", "n_chars", F.xxhash64("text").alias("text_hash"),
                      F.sha2("edited", 256).alias("edited_sha256"),
                      signature(F.col("text"), known).alias("own"), signature(F.col("edited"), known).alias("other")))
    following = Window.partitionBy("bucket").orderBy("copied", "id", "text_hash")
    return (signed.withColumn("next", F.lead("own").over(following)).where("copied = 0")
            .select(F.col("id").alias(key), "n_chars", "edited_sha256", F.array_join("own", "").alias("fingerprint"),
                    F.array_join("other", "").alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("other")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))
