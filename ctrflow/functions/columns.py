"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Impression keys that never identify an impression: the empty string and the
# sentinel 'b' the ad server writes when it has no key.
BROKEN_KEYS = ("", "b")

# Score buckets of the calibration report: 20 buckets of width 0.05, bucket 0
# holding the highest scores.
NUM_BUCKETS = 20
BUCKET_WIDTH = 0.05


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_key(c: str | Column) -> Column:
    """True when an impression key can be joined: not NULL, not '' and not 'b'."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*BROKEN_KEYS)


def valid_key(c: str | Column) -> Column:
    """Key filter of the vocabulary and ranking jobs: NULL and 'b' drop, '' stays."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit("b"))


def is_present(c: str | Column) -> Column:
    """A value is present when it is not NULL and not exactly '' (no trimming)."""
    c = col_of(c).cast("string")
    return F.coalesce(c != F.lit(""), F.lit(False))


def null_as_text(c: str | Column) -> Column:
    """NULL becomes the text 'null', merging with a written 'null'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def normalize_category(c: str | Column) -> Column:
    """Lower-cases a category character by character; '' and NULL become 'null'. No trimming.

    `lower` writes a capital sigma at a word's end in another way than elsewhere, so it goes first.
    """
    low = F.lower(F.translate(col_of(c).cast("string"), "Σ", "σ"))
    return F.coalesce(F.nullif(low, F.lit("")), F.lit("null"))


def parse_score(c: str | Column) -> Column:
    """Score text as double; NULL when unparsable or not finite."""
    d = col_of(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_number(c: str | Column) -> Column:
    return parse_score(c)


def score_bucket(p: str | Column) -> Column:
    """19 - floor(p / 0.05) in double arithmetic: bucket 0 holds the highest scores.

    0.15 lands in bucket 17 and 1.0 in bucket -1, outside the report's buckets.
    """
    return (F.lit(NUM_BUCKETS - 1) - F.floor(col_of(p) / F.lit(BUCKET_WIDTH))).cast("int")


def bucket_section(b: str | Column) -> Column:
    """Interval text of a bucket: '[0.95, 1.0)' for bucket 0 ... '[0.0, 0.05)' for 19."""
    b = col_of(b)
    low = F.round((F.lit(NUM_BUCKETS - 1) - b) * F.lit(BUCKET_WIDTH), 2).cast("string")
    high = F.round((F.lit(NUM_BUCKETS) - b) * F.lit(BUCKET_WIDTH), 2).cast("string")
    return F.concat(F.lit("["), low, F.lit(", "), high, F.lit(")"))


def rate_half_up(k: str | Column, n: str | Column, places: int = 5) -> Column:
    """k / n rounded half up to `places` decimals, computed in integers.

    Integer rounding gives the same digits in every engine, unlike rounding a
    double whose binary value sits just below a tie.
    """
    k, n = col_of(k).cast("long"), col_of(n).cast("long")
    scale = 10**places
    q = F.floor((F.lit(2 * scale) * k + n) / (F.lit(2) * n))
    return F.when(n > 0, q / F.lit(float(scale)))


def percent_text(rate: str | Column, places: int = 5) -> Column:
    """Percentage with a fixed number of decimals and a '%' sign, e.g. '42.85714%'."""
    return F.when(col_of(rate).isNotNull(), F.format_string(f"%.{places}f%%", col_of(rate)))


def compact_day(d: str | Column) -> Column:
    """A date as 'yyyyMMdd'."""
    return F.date_format(col_of(d), "yyyyMMdd")


def parse_compact(c: str | Column) -> Column:
    """'yyyyMMdd' text to a date; NULL when unparsable."""
    return F.to_date(F.try_to_timestamp(col_of(c), F.lit("yyyyMMdd")))


def parse_dashed(c: str | Column) -> Column:
    """'yyyy-MM-dd' text to a date; NULL when unparsable."""
    return F.to_date(F.try_to_timestamp(col_of(c), F.lit("yyyy-MM-dd")))


def serving_day_of_sample_pt(pt: str | Column) -> Column:
    """Sample partitions are written one day after serving: pt - 1 day as 'yyyyMMdd'."""
    return compact_day(F.date_sub(parse_dashed(pt), 1))


def feature_key(code: str | Column, value: str | Column) -> Column:
    """Vocabulary key '<code>_<value>'."""
    return F.concat(col_of(code), F.lit("_"), col_of(value))


def escape_key(key: str | Column) -> Column:
    """Document stores forbid '.' in keys; each '.' becomes '@#_@'."""
    return F.replace(col_of(key), F.lit("."), F.lit("@#_@"))


def libsvm_line(label: str | Column, ids: str | Column) -> Column:
    """'<label> <id>:1 <id>:1 ...' with the label text unchanged and NULL as ''."""
    pairs = F.transform(col_of(ids), lambda i: F.concat(i.cast("string"), F.lit(":1")))
    return F.concat_ws(" ", F.coalesce(col_of(label), F.lit("")), F.array_join(pairs, " "))


def row_fingerprint(columns: list[str], salt=None) -> Column:
    """A 64-bit hash of a whole row that tells NULL apart from any value.

    Spark's hash functions skip NULL inputs, so each column contributes its
    NULL flag and its text; `salt` gives independent hashes of the same row.
    """
    parts = [] if salt is None else [F.lit(salt)]
    for c in columns:
        v = F.col(f"`{c}`")
        parts += [v.isNull(), F.coalesce(v.cast("string"), F.lit(""))]
    return F.xxhash64(*parts)
