"""Rule-based quality filter that cleans line by line before it judges the document.

Every line is tested for punctuation, navigation and boilerplate. Failing lines
are removed, and a document is rejected when the lines it loses hold too much
of its text. All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A document may lose at most this share of its characters with its failing lines.
MAX_LOST_PERCENT = 50

# A sentence ends in the line, if need be inside quotes or brackets.
ENDS_SENTENCE = r"""[.!?:;…。！？؟।]["'”’»)\]]*(?:\s|$)"""
# Marks that stand between or after words where prose has none.
MARKED_WORDS = r"(?:[#*$%&|<>=_~^]|[!?]{2})"
# Menus, breadcrumbs and link lists: one of these and at most two more words.
NAVIGATION = (r"(?iu)^\P{L}*(?:home|menu|login|log in|sign in|sign up|next|previous|back to top|read more|share"
              r"|skip to content|startseite|menü|anmelden|weiterlesen|accueil|connexion|lire la suite|inicio|menú"
              r"|iniciar sesión|leer más|accedi|leggi tutto|início|entrar|leia mais)(?:[^\p{L}\p{N}]+[\p{L}\p{N}]+){0,2}\P{L}*$")
BOILERPLATE = (r"(?iu)(?<!\p{L})(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|use of cookies"
               r"|enable javascript|lorem ipsum|powered by|subscribe to our newsletter"
               r"|alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|verwendung von cookies"
               r"|tous droits réservés|politique de confidentialité|conditions d['’]utilisation"
               r"|todos los derechos reservados|política de privacidad|política de cookies|uso de cookies"
               r"|tutti i diritti riservati|informativa sulla privacy|todos os direitos reservados)(?!\p{L})")
# A line fails if such phrases make up at least this share of its characters.
MAX_BOILERPLATE_PERCENT = 20


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _line_passes(line: Column) -> Column:
    words = F.size(F.split(F.trim(line), SPACE))
    marks = F.length(line) - F.length(F.regexp_replace(line, MARKED_WORDS, ""))
    # Most lines have no such phrase and need no second search.
    phrases = F.when(line.rlike(BOILERPLATE), F.length(line) - F.length(F.regexp_replace(line, BOILERPLATE, ""))).otherwise(0)
    return (line.rlike(ENDS_SENTENCE) & (marks * 5 <= words) & ~line.rlike(NAVIGATION)
            & (100 * phrases < MAX_BOILERPLATE_PERCENT * F.length(line)))


def apply_line_rules(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the quality measures, ``clean_text``, ``base_failed`` and ``kept`` to every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one) and ``n_repeat_words`` (words in five-word runs that occur
    twice or more) describe the text as it came. ``clean_text`` has the lines
    that pass. ``base_failed`` marks texts of under ten words or with over 20%
    repeated words; ``kept`` needs that not to hold, and at most half of the
    characters to be lost with failing lines. A null text counts as empty, so
    it is not kept. Input columns with one of these names are replaced.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept")
    own = [F.col(c) for c in documents.columns if c not in added]
    rows = documents.select(F.struct(*own).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.select("row", "text", _words(F.col("text")).alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = F.when(F.size("words") >= REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (REPEAT_WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("words", i, REPEAT_WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select("row", "text", "lines", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"), windows.alias("windows"),
                       F.filter("lines", _line_passes).alias("passed"))
    # Sorting brings equal runs together; only texts that have any are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("placed", placed)
    twice = F.filter("placed", lambda e, k: (
        (e["h"] == F.get("placed", k - 1)["h"]) | F.coalesce(e["h"] == F.get("placed", k + 1)["h"], F.lit(False))))
    starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-REPEAT_WINDOW).alias("last"))
    repeated = F.aggregate(starts, start, lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(REPEAT_WINDOW), i - a["last"])).cast("long").alias("n"), i.alias("last")),
        lambda a: a["n"])
    rows = rows.select(
        "row.*", "n_words", "word_chars",
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join("passed", "\n").alias("clean_text"),
        F.length(F.array_join("lines", "")).alias("_chars"), F.length(F.array_join("passed", "")).alias("_left"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kept = ~failed & (100 * (F.col("_chars") - F.col("_left")) <= MAX_LOST_PERCENT * F.col("_chars"))
    return rows.withColumn("base_failed", failed).withColumn("kept", kept).drop("_chars", "_left")
