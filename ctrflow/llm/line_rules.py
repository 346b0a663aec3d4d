"""Line-first quality rules: clean a document line by line, then judge what is left.

Rules look at single lines, so one navigation bar or licence notice costs a
document that line and not the whole text. A document is rejected when it fails
the base measures or when the removed lines held too much of its text.
Everything is built-in SQL functions on one row at a time: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.tables import kept, read_table

SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture; a short line holding one is boilerplate.
BOILERPLATE = (
    "all rights reserved|privacy policy|terms of (use|service)|cookie policy|accept cookies|enable javascript|"
    "subscribe to|sign in|log in|click here|read more|licensed under|released under"
)
#: Words from which a line without a sentence mark passes for one of a paragraph wrapped at a fixed width.
WRAPPED_WORDS = 7
SPACE = r"[\\x20\\x09-\\x0D]+"

#: What a line must satisfy to stay. Blank lines stay: they carry no text.
LINE_PASSES = f"""
    line -> trim(line) = '' OR (
        -- punctuation: a sentence mark somewhere, or words enough for a line inside a wrapped sentence
        (line rlike '[.!?:;…。！？؟۔।॥။።]' OR size(split(trim(line), '{SPACE}')) >= {WRAPPED_WORDS})
        -- and few symbols among the words
        AND 10 * (length(line) - length(translate(line, '{SYMBOLS}', ''))) <= size(split(line, '{SPACE}'))
        -- navigation: no row of separated links
        AND NOT line rlike '( [|»·>] .*){{3}}'
        -- shouting: not all in capitals
        AND NOT (length(line) >= 20 AND line = upper(line) AND line <> lower(line))
        -- boilerplate: no short line with a stock phrase
        AND NOT (length(line) <= 120 AND lower(line) rlike '{BOILERPLATE}'))
"""


def apply_line_rules(docs: DataFrame, text: str = "text", max_lost_percent: int = 30,
                     min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Cleans and judges every document.

    Returns `doc` (a struct of all input columns, so no input name can clash),
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, clean_text,
    base_failed and kept. Words are runs of anything but ASCII white space.

    A NULL text counts as empty. An empty text has no words, so it fails the
    base measures. Repeated rows are judged one by one, each the same way.
    Three-word windows are compared by a 64-bit hash within one text.
    """
    parts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    split = parts.selectExpr("doc", "text", f"filter(split(text, '{SPACE}'), w -> w <> '') AS words",
                             "split(text, '\\n') AS lines")
    windows = split.selectExpr(
        "doc", "text", "lines", "size(words) AS n_words",
        """CASE WHEN size(words) < 3 THEN array() ELSE sort_array(transform(sequence(1, size(words) - 2), i ->
               struct(xxhash64(element_at(words, i), element_at(words, i + 1), element_at(words, i + 2)) AS hash,
                      i AS start))) END AS windows""",
        f"filter(lines, {LINE_PASSES}) AS kept_lines",
    )
    # Equal windows are neighbours after the sort; their starts, back in text order, give the words covered.
    repeated = windows.selectExpr(
        "doc", "text", "lines", "n_words", "array_join(kept_lines, '\\n') AS clean_text",
        """sort_array(transform(filter(windows, (w, j) -> coalesce(w.hash = get(windows, j - 1).hash, false)
                                                       OR coalesce(w.hash = get(windows, j + 1).hash, false)),
                                w -> w.start)) AS starts""",
        f"filter(lines, line -> line rlike '[^\\\\x20\\\\x09-\\\\x0D]') AS full_lines",
    )
    measured = repeated.selectExpr(
        "doc", "CAST(n_words AS LONG) AS n_words",
        "CAST(length(translate(text, ' \\t\\n\\u000B\\u000C\\r', '')) AS LONG) AS word_chars",
        f"CAST(length(text) - length(translate(text, '{SYMBOLS}', '')) AS LONG) AS n_symbols",
        "CAST(size(full_lines) - size(array_distinct(full_lines)) AS LONG) AS n_dup_lines",
        """aggregate(starts, named_struct('n', 0L, 'last', -9),
                     (a, i) -> named_struct('n', a.n + least(3, i - a.last), 'last', i), a -> a.n) AS n_repeat_words""",
        "clean_text", "length(text) AS chars", "length(clean_text) AS clean_chars",
    )
    judged = measured.withColumn(
        "base_failed", F.expr(f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"))
    return judged.withColumn(
        "kept", F.expr(f"NOT base_failed AND 100 * (chars - clean_chars) <= {max_lost_percent} * chars")
    ).drop("chars", "clean_chars")


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines taken out of `text` and `n_chars` counted anew."""
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    row = F.struct(*[
        changed[f.name].cast(f.dataType).alias(f.name) if f.name in changed else F.col(f"doc.`{f.name}`").alias(f.name)
        for f in docs.schema.fields
    ])
    # Stored before the filter: Spark would move the filter down and write every measure out again inside it.
    judged = kept(docs.sparkSession, apply_line_rules(docs).select(row.alias("row"), "kept"), "judged-documents")
    return judged.where("kept").select("row.*")


def document_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base measures and verdict for every row of `documents`."""
    return apply_line_rules(read_table(spark, root, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
