"""Language identification by compression.

Each language is represented by a raw-content zstandard dictionary: text of
that language which the compressor may copy from. A text is compressed once
per language, and the dictionary that makes it smallest names the language.
The decision is unsafe, which the caller sees as ``accepted`` = false, if the
winner leads by much less than it does on texts of its language of that length,
or if its dictionary saves much less than it does on those.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.columns import schema_with

UNDETERMINED = "und"
SAMPLE_TEXTS = 160
SAMPLE_CHARS = 800
# Short blocks keep the dictionary, not the text's own earlier part, the main thing to copy from.
BLOCK_CHARS = 4000
LEVEL = 6
MIN_MARGIN = 0.001
# Labelled texts per language that set what is accepted, pieces of each length, and the share accepted.
LIMIT_TEXTS = 80
LIMIT_CHARS = (16, 32, 64, 128, 256, 512, 1024, 2048, BLOCK_CHARS)
LIMIT_PIECES = 4
ACCEPTED_SHARE = 0.99
MIN_PIECES = 20
# A few pieces show the lowest values poorly, so texts need only reach this share of them.
TOLERANCE = 0.5

_LETTER = regex.compile(r"\p{L}")


class Limits(NamedTuple):
    """What a language's own texts reach at some lengths: lead over the second language, and saving by the dictionary."""

    chars: list[int]
    margins: list[float]
    savings: list[float]


class Languages(NamedTuple):
    """A dictionary for each language, and limits for those with enough labelled text to set them."""

    dictionaries: dict[str, bytes]
    limits: dict[str, Limits]


class Match(NamedTuple):
    """The best language, by what share it beats the second, and what share its dictionary saves."""

    lang: str
    margin: float
    saving: float


def _compressors(dictionaries: dict[str, bytes]) -> dict[str | None, zstandard.ZstdCompressor]:
    """One compressor per language, and under None one without a dictionary."""
    compressors = {None: zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)}
    for lang, content in dictionaries.items():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False)
    return compressors


def learn_dictionaries(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                       texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> Languages:
    """One dictionary per language from a bounded sample of its labelled texts, and limits from others.

    At most ``texts`` different texts per language, chosen by their hash, give
    at most ``chars`` characters each to the dictionary, and half as many again
    set the limits; nothing else is brought to the driver. Rows without text or
    language are not used.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL AND length(trim(text)) > 0")
    # Copies share a hash and are thinned as one, so they count as one text here too.
    known = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("count"))
    # A hash threshold thins each language to a few times the sample before anything is sorted.
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    # There is one row per language, so the texts can stay where they are.
    thinned = (rows.join(F.broadcast(known), "lang").where(chance * F.col("count") < 8 * texts)
               .select("lang", F.substring("text", 1, max(chars, BLOCK_CHARS)).alias("text"), chance.alias("order"))
               .distinct())
    first = Window.partitionBy("lang").orderBy("order", "text")
    sample = thinned.withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts + LIMIT_TEXTS)
    learned: dict[str, list[str]] = {}
    others: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").collect():
        # Every third text sets the limits, also where there are few.
        kind = others if row["n"] % 3 == 0 and len(others.get(row["lang"], ())) < LIMIT_TEXTS else learned
        kind.setdefault(row["lang"], []).append(row["text"].lower())
    dictionaries = {lang: "\n".join(t[:chars] for t in found[:texts]).encode() for lang, found in learned.items()}
    return Languages(dictionaries, _learn_limits(others, dictionaries))


def _learn_limits(labelled: dict[str, list[str]], dictionaries: dict[str, bytes]) -> dict[str, Limits]:
    """What nearly all rightly named pieces of each language's texts reach, by length."""
    compressors, limits = _compressors(dictionaries), {}
    for lang, texts in labelled.items():
        found = Limits([], [], [])
        for size in LIMIT_CHARS:
            pieces = [t[i:i + size] for t in texts for i in range(0, min(len(t) - size + 1, size * LIMIT_PIECES), size)]
            right = [m for m in (classify(p, compressors) for p in pieces) if m.lang == lang]
            if len(right) >= MIN_PIECES:
                found.chars.append(size)
                found.margins.append(float(np.quantile([m.margin for m in right], 1 - ACCEPTED_SHARE)))
                found.savings.append(float(np.quantile([m.saving for m in right], 1 - ACCEPTED_SHARE)))
        if found.chars:
            limits[lang] = found
    return limits


def classify(text: str | None, compressors: dict[str | None, zstandard.ZstdCompressor]) -> Match:
    """The language whose dictionary compresses the whole text best."""
    if not text or len(compressors) < 2 or not _LETTER.search(text):
        return Match(UNDETERMINED, 0.0, 0.0)
    text = text.lower()
    blocks = [text[i:i + BLOCK_CHARS].encode("utf-8", "surrogatepass") for i in range(0, len(text), BLOCK_CHARS)]
    sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in compressors.items()}
    plain = sizes.pop(None)
    (best, lang), *others = sorted((size, lang) for lang, size in sizes.items())
    return Match(lang, 1 - best / others[0][0] if others else 1.0, 1 - best / plain)


def is_safe(match: Match, length: int, limits: dict[str, Limits], min_margin: float = MIN_MARGIN) -> bool:
    """Whether a text of this length is as clearly of its language as that language's own texts are."""
    if match.lang == UNDETERMINED or match.margin <= 0 or match.margin < min_margin:
        return False
    if not (own := limits.get(match.lang)):
        return True
    at, known = np.log(length), np.log(own.chars)
    # In a block longer than the known pieces the same saved bytes are a smaller share.
    needed = TOLERANCE * min(1.0, own.chars[-1] / min(length, BLOCK_CHARS))
    return bool(match.margin >= needed * np.interp(at, known, own.margins)
                and match.saving >= needed * np.interp(at, known, own.savings))


def identify_languages(documents: DataFrame, languages: Languages, text_column: str = "text",
                       min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` to every row.

    The score (0 to 1) is the share by which the best dictionary beats the
    second. A row is not accepted below ``min_margin``, nor far below
    what the language's own texts of that length reach. A text that is null or has no
    letter is ``und`` with score 0 and not accepted; a tie goes to the first
    language by name and is not accepted. Columns of the input that have one of
    these three names are replaced.
    """
    added = ("lang_pred", "lang_score", "lang_accepted")
    kept = documents.select([c for c in documents.columns if c not in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(languages.dictionaries)
        for batch in batches:
            texts = [text.as_py() for text in batch.column(text_column)]
            found = [classify(text, compressors) for text in texts]
            safe = [is_safe(m, len(t or ""), languages.limits, min_margin) for m, t in zip(found, texts)]
            columns = [*batch.columns, pa.array([m.lang for m in found], pa.string()),
                       pa.array([m.margin for m in found], pa.float64()), pa.array(safe, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *added])

    return kept.mapInArrow(run, schema_with(kept, "lang_pred string, lang_score double, lang_accepted boolean"))


def is_held_out(id_column: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of learning, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == fold, F.lit(False))
