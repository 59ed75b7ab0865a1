"""I-Match fingerprints with randomised lexicons, using only DataFrame functions.

Very common terms are uninformative and very rare ones are mostly typos, so a fingerprint hashes the
sorted, distinct mid-frequency terms. A single changed term changes the hash, so hashing is repeated
over several random subsets of the lexicon, some of which are likely to omit that term. See Kolcz,
Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.corpus import text_or_empty, text_version_hash
from retailmart.llm.workspace import stored
from retailmart.operators.joins import broadcast_if_small


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.5, max_idf: float = 10.0, min_doc_freq: int = 2
) -> DataFrame:
    """Return each hashed ``term`` whose IDF, ln(N / n), is between ``min_idf`` and ``max_idf``.

    A term is a lower-cased alphanumeric token that occurs in at least ``min_doc_freq`` documents.
    Every row counts as a document, including duplicates and rows without text. Regardless of corpus
    size, the lexicon has at most exp(``max_idf``) times as many terms as the average document.
    """
    terms = docs.select(F.explode(_distinct_terms()).alias("term"))
    doc_freqs = terms.groupBy(F.xxhash64("term").alias("term")).count()
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    is_eligible = idf.between(min_idf, max_idf) & (F.col("count") >= min_doc_freq)
    return stored(doc_freqs.where(is_eligible).select("term"))


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    n_subsets: int = 7,
    sample_fraction: float = 2 / 3,
    min_terms: int = 5,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``fingerprint``, a dash-separated list of hex hashes.

    The first hash uses the full ``lexicon``. The rest use ``n_subsets`` random subsets that include
    each term with probability ``sample_fraction``. If fewer than ``min_terms`` terms remain, the
    full-text hash is used instead, so short and empty texts match only exact duplicates.

    Identical texts have identical fingerprints, null text is treated as empty, and long texts are
    not truncated. Rows are deduplicated on id and text, and null ids are preserved. Other columns
    are ignored regardless of name. Empty input produces empty output.
    """
    hashed_docs = docs.select(
        "doc_id",
        text_version_hash().alias("version"),
        F.transform(_distinct_terms(), lambda term: F.xxhash64(term)).alias("terms"),
    )
    terms = hashed_docs.select(
        "doc_id", "version", F.posexplode_outer("terms").alias("place", "term")
    )
    # A 32-bit hash is enough to distinguish terms within a document and halves the shuffle size.
    term_codes = broadcast_if_small(lexicon).select(
        "term", F.hash("term").alias("code")
    )
    is_first_doc_row = F.coalesce("place", F.lit(0)) == 0
    codes_by_doc = (
        terms.join(term_codes, "term", "left")
        .where(F.col("code").isNotNull() | is_first_doc_row)
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
    )
    hash_threshold = int(sample_fraction * 2**32) - 2**31

    def sample_codes(seed: int) -> Column:
        return F.filter(
            "codes", lambda code: F.hash(code, F.lit(seed)) < hash_threshold
        )

    def hash_codes(codes: Column) -> Column:
        digest = F.when(F.size(codes) >= min_terms, F.xxhash64(codes)).otherwise(
            F.col("version")
        )
        return F.lower(F.lpad(F.hex(digest), 16, "0"))

    hashes = F.transform(
        F.array("codes", *map(sample_codes, range(n_subsets))), hash_codes
    )
    return codes_by_doc.select("doc_id", F.array_join(hashes, "-").alias("fingerprint"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of lexicon hashes that match. Any match suggests a near duplicate."""
    matches = F.zip_with(F.split(left, "-"), F.split(right, "-"), lambda a, b: a == b)
    return F.size(F.array_remove(matches, False)) / F.size(matches)


def _distinct_terms() -> Column:
    words = F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+")
    return F.array_remove(F.array_distinct(words), "")
