"""Receipt QR payloads: classification, metadata, tallies, legacy JSON and RAW.

Every scan row carries up to three decoded QR strings. They are exploded to one
row per payload ``(scan_id, slot, raw)`` and parsed with Spark's own string,
array and variant expressions, so the whole table of receipts is parsed in one
distributed pass with no Python in the data path.

Payload formats:

* metadata: ``type,precinct,report_hash,result_hash,RV=n|CB=n|RB=n|VT=x%``
* tally: ``LABEL\\ncode:pos=votes|...`` or on one line ``LABEL code:pos=votes|...``
* legacy JSON: one contest object, or an array of them
* anything else is kept as a RAW contest that is shown but never compared
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.codes import category_of, pad_code
from canvass.functions.text import WS_CLASS, leading_float, leading_int, trim_ws

RAW_CODE = "RAW"
RAW_NAME = "Unparsed QR Data"
RAW_CATEGORY = "Raw"
NO_PRECINCT_WARNING = ("Could not auto-detect precinct from scanned QR codes. "
                       "Did you scan a metadata QR?")

# Metadata as the capture screen recognises it (stricter than the parser):
# numeric type, 8+ digit precinct, two hexadecimal hashes, then RV=.
METADATA_CLASS_RE = r"(?i)^[0-9]+,[0-9]{8,},[0-9a-f]+,[0-9a-f]+,RV="
# A one-line tally: a label, white space, then the contest code and entries.
ONE_LINE_TALLY_RE = r"(?s)^(.*)" + WS_CLASS + r"([0-9]+:[0-9|=]+)$"
# The data line of a tally: contest code, colon, at least one character.
TALLY_DATA_RE = r"^([0-9]+):(.+)$"
# Metadata statistics and the fields they fill.
STAT_KEYS = [("RV", "registered_voters"), ("CB", "cast_ballots"),
             ("RB", "remaining_ballots"), ("VT", "voter_turnout_pct")]

KNOWN_CLASSES = ["Metadata", "NATIONAL", "PARTY LIST"]

ENTRY_DDL = "array<struct<candidate:string,party:string,votes:bigint,position:int>>"


def payloads(scans: DataFrame) -> DataFrame:
    """One row per non-empty QR payload: ``scan_id, slot (1..3), raw``."""
    return (scans.select("scan_id", F.posexplode(F.array("qr_raw_1", "qr_raw_2", "qr_raw_3"))
                         .alias("_pos", "raw"))
            .where(F.col("raw").isNotNull() & (F.col("raw") != ""))
            .select("scan_id", (F.col("_pos") + 1).cast("int").alias("slot"), "raw"))


# ---------------------------------------------------------------- classification

def _tally_label(t: Column) -> Column:
    lines = F.split(t, "\n", -1)
    one_line = F.when(t.rlike(ONE_LINE_TALLY_RE),
                      trim_ws(F.regexp_extract(t, ONE_LINE_TALLY_RE, 1)))
    return F.when(F.size(lines) >= 2, trim_ws(F.get(lines, 0))).otherwise(one_line)


def payload_class(raw: Column) -> Column:
    """``Metadata``, ``NATIONAL``, ``PARTY LIST`` or NULL for an unknown payload."""
    t = trim_ws(raw)
    label = _tally_label(t)
    return (F.when(t.rlike(METADATA_CLASS_RE), F.lit("Metadata"))
            .when(label == "NATIONAL", F.lit("NATIONAL"))
            .when(label == "PARTY LIST", F.lit("PARTY LIST")))


def classify_payloads(scans: DataFrame) -> DataFrame:
    return payloads(scans).select("scan_id", "slot", payload_class(F.col("raw")).alias("class"))


def dedupe_payloads(scans: DataFrame) -> DataFrame:
    """Keep the first payload of each known class per scan and drop repeated unknown text.

    "First" is the lowest slot. The grouping key is the class, or the text for
    unknown payloads, and ``min(slot)`` per key picks the survivor: an
    aggregation with a map-side combine rather than a sort of each scan.
    """
    p = payloads(scans).withColumn("class", payload_class(F.col("raw")))
    key = F.coalesce(F.concat(F.lit("K:"), F.col("class")), F.concat(F.lit("U:"), F.col("raw")))
    keep = (p.groupBy("scan_id", key.alias("_k")).agg(F.min("slot").alias("slot"))
            .select("scan_id", "slot"))
    return p.join(keep, ["scan_id", "slot"], "left_semi").select("scan_id", "slot", "class", "raw")


def scan_completeness(scans: DataFrame) -> DataFrame:
    """Payload count and presence of the three known receipts, per scan."""
    kept = dedupe_payloads(scans)
    per_scan = kept.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.bool_or(F.col("class") == "NATIONAL").alias("has_national"),
        F.bool_or(F.col("class") == "PARTY LIST").alias("has_party_list"),
        F.bool_or(F.col("class") == "Metadata").alias("has_metadata"))
    out = scans.select("scan_id").join(per_scan, "scan_id", "left")
    flags = ["has_national", "has_party_list", "has_metadata"]
    out = out.select("scan_id", F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads"),
                     *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    return out.withColumn("complete", F.col("has_national") & F.col("has_party_list")
                          & F.col("has_metadata"))


# ---------------------------------------------------------------- metadata

def _metadata_fields(raw: Column) -> Column:
    """Struct of parsed metadata, or NULL when the payload is not metadata."""
    t = trim_ws(raw)
    parts = F.split(t, ",", -1)
    precinct = trim_ws(F.get(parts, 1))
    is_meta = (F.size(parts) >= 5) & precinct.rlike(r"^[0-9]{8,}$")
    stats = trim_ws(F.array_join(F.slice(parts, 5, F.greatest(F.size(parts) - 4, F.lit(1))), ","))
    pairs = F.transform(
        F.split(stats, r"\|", -1),
        lambda p: F.struct(
            F.when(F.instr(p, "=") > 0,
                   trim_ws(F.substring_index(p, "=", 1))).alias("k"),
            leading_float(F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("v")))
    def keyed(key: str):
        return lambda x: (x["k"] == key) & x["v"].isNotNull()

    figures = []
    for key, name in STAT_KEYS:
        valid = F.filter(pairs, keyed(key))
        figures.append(F.coalesce(F.get(F.reverse(valid), 0)["v"], F.lit(0.0)).alias(name))
    return F.when(is_meta, F.struct(
        trim_ws(F.get(parts, 0)).alias("type"), precinct.alias("precinct_id"),
        trim_ws(F.get(parts, 2)).alias("report_hash"),
        trim_ws(F.get(parts, 3)).alias("result_hash"), *figures))


def receipt_metadata(scans: DataFrame) -> DataFrame:
    """Metadata of each scan from its lowest-slot metadata payload."""
    p = payloads(scans).withColumn("m", _metadata_fields(F.col("raw"))).where(F.col("m").isNotNull())
    first = p.groupBy("scan_id").agg(F.min_by(F.struct("slot", "m"), "slot").alias("f"))
    return first.select("scan_id", "f.slot", "f.m.*")


# ---------------------------------------------------------------- tallies

def _all_digits(c: Column) -> Column:
    """True for non-empty text made only of ASCII digits (no regular expression)."""
    return (F.length(c) > 0) & (F.translate(c, "0123456789", "") == "")


def _tally_fields(raw: Column) -> Column:
    """Struct of a parsed tally (code, label, entries), or NULL when not a tally."""
    t = trim_ws(raw)
    lines = F.split(t, "\n", -1)
    multi = F.size(lines) >= 2
    one_line = t.rlike(ONE_LINE_TALLY_RE)
    label = F.when(multi, trim_ws(F.get(lines, 0))).when(
        one_line, trim_ws(F.regexp_extract(t, ONE_LINE_TALLY_RE, 1)))
    data = F.when(multi, trim_ws(F.get(lines, 1))).when(
        one_line, trim_ws(F.regexp_extract(t, ONE_LINE_TALLY_RE, 2)))
    ok = data.isNotNull() & data.rlike(TALLY_DATA_RE)
    code = pad_code(F.regexp_extract(data, TALLY_DATA_RE, 1))

    def entry(e: Column) -> Column:
        halves = F.split(e, "=", -1)
        pos = F.get(halves, 0)
        votes_text = F.get(halves, 1)
        # Plain digits are the common case and need no regular expression.
        votes = (F.when(_all_digits(votes_text), votes_text.try_cast("bigint"))
                 .when(votes_text.rlike("^" + WS_CLASS + "*[0-9]+" + WS_CLASS + "*$"),
                       trim_ws(votes_text).try_cast("bigint")))
        position = F.when(_all_digits(pos), pos.try_cast("int")).otherwise(leading_int(pos))
        return F.struct(F.concat(F.lit("Position "), pos).alias("candidate"),
                        F.lit("").alias("party"),
                        F.coalesce(votes, F.lit(0)).cast("bigint").alias("votes"),
                        position.alias("position"))

    entries = F.filter(F.transform(F.split(F.regexp_extract(data, TALLY_DATA_RE, 2), r"\|", -1),
                                   entry),
                       lambda x: x["votes"] > 0)
    return F.when(ok, F.struct(code.alias("contest_code"), label.alias("contest_name"),
                               entries.alias("candidates")))


def parse_tally_payloads(scans: DataFrame) -> DataFrame:
    """One contest per tally payload, entries labelled ``Position n``; votes <= 0 dropped."""
    p = (payloads(scans)
         .where(_metadata_fields(F.col("raw")).isNull())
         .withColumn("t", _tally_fields(F.col("raw"))).where(F.col("t").isNotNull()))
    return p.select("scan_id", "slot", "t.contest_code", "t.contest_name",
                    category_of("t.contest_code").alias("category"), "t.candidates")


# ---------------------------------------------------------------- legacy JSON

def _valid_json(raw: Column) -> Column:
    """Parsed variant of the payload, NULL when it is not valid JSON.

    ``try_parse_json`` stops after the first complete value. Text that also
    parses as the only element of an array and as the value of an object holds
    one value and nothing after it.
    """
    wrapped = [F.try_parse_json(F.concat(F.lit(a), raw, F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}"))]
    return F.when(wrapped[0].isNotNull() & wrapped[1].isNotNull(), F.try_parse_json(raw))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _truthy(x: Column) -> Column:
    """JavaScript truthiness of a variant: not missing, null, false, 0, NaN or ''."""
    kind = F.schema_of_variant(x)
    return (x.isNotNull() & ~F.is_variant_null(x) & F.coalesce(
        F.when(kind == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(kind == "STRING", F.try_variant_get(x, "$", "string") != "")
        .when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"),
              F.coalesce(F.try_variant_get(x, "$", "double") != 0, F.lit(False)))
        .otherwise(F.lit(True)), F.lit(False)))


def _text(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def _json_votes(x: Column) -> Column:
    d = trim_ws(_text(x)).try_cast("double")
    whole = d.isNotNull() & (d == F.floor(d)) & ~F.isnan(d)
    return F.coalesce(F.when(whole, d.try_cast("bigint")), F.lit(0)).cast("bigint")


def _json_items(raw: Column) -> Column:
    """Struct of (contests, failed) for a JSON payload; NULL when it is not JSON.

    Items are the array elements, or the value itself. An item with a truthy
    contest_code and candidates gives a contest. A null item, non-array
    candidates or a nameless/null candidate fails that item: it and every
    later item are dropped and the payload also yields a RAW row. A JSON
    ``null`` payload fails as a whole.
    """
    v = _valid_json(raw)
    is_array = F.schema_of_variant(v).startswith("ARRAY")
    items = F.when(is_array, F.try_variant_get(v, "$", "array<variant>")).otherwise(F.array(v))

    def item(x: Column, i: Column) -> Column:
        cc, cands = _field(x, "contest_code"), _field(x, "candidates")
        cand_list = F.try_variant_get(cands, "$", "array<variant>")
        wanted = _truthy(cc) & _truthy(cands)

        def bad_candidate(c: Column) -> Column:
            return (c.isNull() | F.is_variant_null(c)
                    | ~(_truthy(_field(c, "candidate")) | _truthy(_field(c, "name"))))

        broken = wanted & (cand_list.isNull() | F.exists(cand_list, bad_candidate))
        fail = F.is_variant_null(x) | broken

        def entry(c: Column) -> Column:
            name = F.when(_truthy(_field(c, "candidate")), _text(_field(c, "candidate"))) \
                .otherwise(_text(_field(c, "name")))
            party = F.when(_truthy(_field(c, "party")), _text(_field(c, "party"))).otherwise("")
            return F.struct(name.alias("candidate"), party.alias("party"),
                            _json_votes(_field(c, "votes")).alias("votes"),
                            F.lit(None).cast("int").alias("position"))

        code_text = _text(cc)
        return F.struct(
            i.alias("i"), fail.alias("fail"), (wanted & ~fail).alias("ok"),
            pad_code(code_text).alias("contest_code"),
            F.when(_truthy(_field(x, "contest_name")), _text(_field(x, "contest_name")))
            .otherwise(code_text).alias("contest_name"),
            F.when(_truthy(_field(x, "category")), _text(_field(x, "category")))
            .otherwise(F.lit("Unknown")).alias("category"),
            F.when(wanted & ~fail, F.transform(cand_list, entry)).alias("candidates"))

    parsed = F.transform(items, item)
    first_fail = F.array_min(F.transform(F.filter(parsed, lambda x: x["fail"]), lambda x: x["i"]))
    good = F.filter(parsed, lambda x: x["ok"] & (first_fail.isNull() | (x["i"] < first_fail)))
    contests = F.transform(good, lambda x: F.struct(
        x["contest_code"].alias("contest_code"), x["contest_name"].alias("contest_name"),
        x["category"].alias("category"), x["candidates"].alias("candidates")))
    return F.when(v.isNotNull(), F.struct(contests.alias("contests"),
                                          first_fail.isNotNull().alias("failed")))


def _non_tally(scans: DataFrame) -> DataFrame:
    return (payloads(scans)
            .where(_metadata_fields(F.col("raw")).isNull() & _tally_fields(F.col("raw")).isNull()))


def _raw_contest(raw: Column) -> list[Column]:
    return [F.lit(RAW_CODE).alias("contest_code"), F.lit(RAW_NAME).alias("contest_name"),
            F.lit(RAW_CATEGORY).alias("category"),
            F.array(F.struct(raw.alias("candidate"), F.lit("").alias("party"),
                             F.lit(0).cast("bigint").alias("votes"),
                             F.lit(None).cast("int").alias("position"))).alias("candidates")]


def _json_stage(scans: DataFrame) -> DataFrame:
    # Of repeated keys in an object the last one counts, as in other JSON readers.
    scans.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return _non_tally(scans).withColumn("j", _json_items(F.col("raw")))


def parse_json_payloads(scans: DataFrame) -> DataFrame:
    """Contests read from legacy JSON payloads, numbered by ``item`` in order found."""
    j = _json_stage(scans).where(F.col("j").isNotNull())
    return (j.select("scan_id", "slot", F.posexplode("j.contests").alias("_i", "c"))
            .select("scan_id", "slot", (F.col("_i") + 1).cast("int").alias("item"), "c.*"))


def unparsed_payloads(scans: DataFrame) -> DataFrame:
    """Payloads no format can read, as RAW contests holding the untrimmed text.

    Includes invalid JSON, JSON ``null`` and JSON whose items fail part way
    (the contests read before the failure still count as JSON contests).
    """
    j = _json_stage(scans)
    raw_rows = j.where(F.col("j").isNull() | F.col("j.failed"))
    return raw_rows.select("scan_id", "slot", *_raw_contest(F.col("raw")))


def parse_receipts(scans: DataFrame) -> DataFrame:
    """All receipt contests of every scan, each payload sent to the first format that fits.

    Order of formats: metadata (no contest), tally, JSON (plus a RAW contest
    when an item fails), then RAW. ``item`` numbers the contests of a payload
    from 1 in the order found.
    """
    # Of repeated keys in an object the last one counts, as in other JSON readers.
    scans.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    p = (payloads(scans)
         .withColumn("m", _metadata_fields(F.col("raw")))
         .where(F.col("m").isNull())
         .withColumn("t", _tally_fields(F.col("raw"))))
    tallies = (p.where(F.col("t").isNotNull())
               .select("scan_id", "slot", F.lit(1).alias("item"), "t.contest_code",
                       "t.contest_name", category_of("t.contest_code").alias("category"),
                       "t.candidates"))
    rest = p.where(F.col("t").isNull()).withColumn("j", _json_items(F.col("raw")))
    found = F.coalesce(F.col("j.contests"), F.array().cast(
        "array<struct<contest_code:string,contest_name:string,category:string,"
        "candidates:" + ENTRY_DDL + ">>"))
    raw_struct = F.struct(*_raw_contest(F.col("raw")))
    needs_raw = F.col("j").isNull() | F.col("j.failed")
    contests = F.when(needs_raw, F.concat(found, F.array(raw_struct))).otherwise(found)
    others = (rest.select("scan_id", "slot", F.posexplode(contests).alias("_i", "c"))
              .select("scan_id", "slot", (F.col("_i") + 1).cast("int").alias("item"), "c.*"))
    return tallies.unionByName(others)


# ---------------------------------------------------------------- precinct detection

def detect_precinct(scans: DataFrame) -> DataFrame:
    """Settle each scan's machine id, from the payloads when it was left empty.

    An id that is NULL, empty or ``auto-detect`` is replaced by the second
    comma field (trimmed, 8+ digits) of the first such line in slot order;
    failing that it becomes ``unknown`` with a warning.
    """
    def lines_ids(q: Column) -> Column:
        lines = F.split(trim_ws(q), "\n", -1)
        found = F.transform(lines, lambda line: F.when(
            (F.size(F.split(line, ",", -1)) >= 2)
            & trim_ws(F.get(F.split(line, ",", -1), 1)).rlike(r"^[0-9]{8,}$"),
            trim_ws(F.get(F.split(line, ",", -1), 1))))
        return F.when(q.isNull() | (q == ""), F.array().cast("array<string>")).otherwise(found)

    ids = F.flatten(F.transform(F.array("qr_raw_1", "qr_raw_2", "qr_raw_3"), lines_ids))
    detected = F.get(F.filter(ids, lambda x: x.isNotNull()), 0)
    pid = F.col("precinct_id")
    needs = pid.isNull() | (pid == "") | (pid == "auto-detect")
    return scans.select(
        "scan_id",
        F.when(needs, F.coalesce(detected, F.lit("unknown"))).otherwise(pid).alias("precinct_id"),
        (needs & detected.isNotNull()).alias("detected"),
        F.when(needs & detected.isNull(), F.lit(NO_PRECINCT_WARNING)).alias("warning"))
