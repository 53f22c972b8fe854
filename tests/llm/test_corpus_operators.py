"""Corpus operators against brute-force versions, exact round trips and held-out text.

Texts, credentials and documents here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import math
import os
import random
import string
import re
from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from canvass.llm import (bpe, decontamination, language_id, line_rules, lm_scoring, near_duplicates,
                         secret_scan, sharding)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"en": ["the", "ing", "and", "er", "th", "ou"], "de": ["der", "sch", "ung", "ein", "ich", "be"]}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def _prose(rng, words, lang="en"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = [_prose(rng, n, lang) + "." for n in (3, 12, 60, 200) for lang in ("en", "de") for _ in range(6)]
    near = []
    for text in base[-12:]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", "  \n\t ", "one", "one two three", "One two three", "a " * 3000, "é ß\n€ 😀", "x" * 5000]
    return base + near + base[:9] + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Ids that are null or repeated, and columns whose names the operators add themselves."""
    rows = [(i, t, "de" if t and "sch" in t else "en", "kept", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, "x", 2)],
                                 "doc_id long, text string, lang string, secrets string, n_words int")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_shards_are_the_smallest_that_greedy_filling_allows(documents, nothing):
    rows = sharding.assign_shards(documents, 5).collect()
    sizes, slots, by_text = Counter(), {}, {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert by_text.setdefault((r["text_crc32"], r["size"]), r["shard"]) == r["shard"]
    assert len(rows) == documents.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 5 + max(r["size"] for r in rows)
    assert sharding.assign_shards(nothing, 5).count() == 0


def test_smallest_capacity_equals_brute_force(spark):
    rng = random.Random(1)
    groups = [(f"{rng.getrandbits(64):016x}", rng.randint(1, 50)) for _ in range(200)]
    table = spark.createDataFrame(groups, "digest string, size long")
    cuts = sharding.smallest_capacity_cuts(table, 7)
    sizes = Counter()
    for digest, size in groups:
        sizes[sum(cut <= digest for cut in cuts)] += size

    def shards_needed(capacity):
        needed, filled = 1, 0
        for _, size in sorted(groups):
            needed, filled = (needed + 1, size) if filled + size > capacity else (needed, filled + size)
        return needed

    assert max(sizes.values()) == next(c for c in range(50, 10_000) if shards_needed(c) <= 7)


def _shingles(text):
    words = SPACED.findall(_lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(documents, nothing, texts):
    sets = [_shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = near_duplicates.link_components(documents).collect()
    for r in rows:
        if r["id"] is not None:
            expected = (len(sets[r["id"]]), component[r["id"]], component[r["id"]] == r["id"])
            assert (r["n_shingles"], r["component"], r["kept"]) == expected
    assert len(rows) == documents.count()
    assert near_duplicates.link_components(nothing).count() == 0


def test_benchmark_matches_equal_brute_force():
    import pyarrow as pa
    rng = random.Random(3)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for _ in range(60):
        items = [(str(i), " ".join(rng.choices("ab", k=rng.randint(0, 30)))) for i in range(4)]
        docs = ["-".join(rng.choices("ABab", k=rng.randint(0, 60))) for _ in range(5)] + ["", None]
        sizes, found = decontamination.find_matches(pa.array(docs), decontamination.Benchmark(items))
        for doc, size, matches in zip(docs, sizes, found):
            words, hit, hit_items = word.findall(_lower(doc)), set(), set()
            for item, text in items:
                own = word.findall(text)
                n = min(13, len(own))
                windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
                for i in range(len(words) - n + 1):
                    if tuple(words[i:i + n]) in windows:
                        hit |= set(range(i, i + n))
                        hit_items.add(item)
            assert (size, decontamination.covered_words(matches)) == (len(words), len(hit))
            assert {m[0] for m in matches} == hit_items


def test_contamination_of_odd_tables(documents, nothing):
    benchmark = documents.select(F.col("doc_id").alias("item_id"), "text").where("doc_id in (20, 50, 60)")
    rows = {r["doc_id"]: r for r in decontamination.find_contamination(documents, benchmark).collect()}
    assert rows[20]["contaminated"] and rows[20]["n_hit"] == rows[20]["n_words"]
    assert decontamination.find_contamination(documents, benchmark.where("false")).where("contaminated").count() == 0
    assert decontamination.find_contamination(nothing, benchmark).count() == 0


def test_base_scores_are_exact_and_the_model_predicts_unseen_text_better(documents, nothing, texts):
    trained = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    rows = lm_scoring.score_texts(documents, trained, F.col("doc_id") % 3 == 1).collect()
    tokens = [[*SPACED.findall(_lower(t)), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    counts.update(w for r in [3] if r % 3 for w in tokens[r])
    total = sum(counts.values())
    for r in rows:
        if r["id"] is not None:
            own = tokens[r["id"]]
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
    unseen = [r for r in rows if r["id"] is not None and r["id"] % 3 == 0]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert lm_scoring.score_texts(nothing, trained, trained).count() == 0


def test_languages_of_held_out_texts(documents, nothing):
    rng = random.Random(5)
    rows = [(i, _prose(rng, 40, lang), lang) for i in range(60) for lang in SYLLABLES]
    labelled = documents.sparkSession.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language_id.learn_dictionaries(labelled.where("doc_id < 40"))
    found = language_id.identify_languages(labelled.where("doc_id >= 40"), dictionaries)
    assert found.where("lang_pred = lang AND lang_accepted").count() == found.count()
    odd = {r["text"]: r for r in language_id.identify_languages(documents, dictionaries).collect()}
    assert all(odd[t]["lang_pred"] == "und" and not odd[t]["lang_accepted"] for t in (None, "", "  \n\t "))
    assert language_id.identify_languages(nothing, language_id.learn_dictionaries(nothing)).count() == 0


def test_texts_of_no_known_language_are_not_accepted(spark):
    rng = random.Random(8)
    rows = [(_prose(rng, 60, lang), lang) for _ in range(300) for lang in SYLLABLES]
    languages = language_id.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    # Made-up words of random letters, which belong to no language.
    junk = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz     ", k=rng.choice((60, 300, 900)))) for _ in range(100)]
    known = [_prose(rng, rng.choice((10, 60, 200)), lang) for _ in range(50) for lang in SYLLABLES]
    found = language_id.identify_languages(spark.createDataFrame([(t,) for t in junk + known], "text string"), languages)
    accepted = {r["text"] for r in found.where("lang_accepted").collect()}
    assert not accepted & set(junk) and len(accepted) >= 98


def test_copies_do_not_thin_out_a_language(spark):
    rng = random.Random(6)
    texts = spark.createDataFrame([(_prose(rng, 20),) for _ in range(400)], "text string").withColumn("lang", F.lit("en"))
    copies = spark.range(300_000).select(F.lit("one and the same").alias("text"), F.lit("en").alias("lang"))
    learned = language_id.learn_dictionaries(texts.union(copies))
    assert learned == language_id.learn_dictionaries(texts.union(copies.limit(1)))


INNER = "my password = hunter2hunter2 ok"


@pytest.mark.parametrize("encoded, depth", [
    (INNER, 0), ("token%3Dabcdefgh12", 1), ("p\\u0061ssword=abcdefgh12", 1), ("%2574oken%253Dabcdefgh12", 2),
    (base64.b64encode(INNER.encode()).decode(), 1), (base64.b64encode(base64.b64encode(INNER.encode())).decode(), 2),
    (base64.b64encode(gzip.compress(INNER.encode())).decode(), 1)])
def test_secrets_are_found_under_encodings(encoded, depth):
    text = f"é {encoded} tail"
    (found,) = secret_scan.find_secrets(text)
    assert found.depth == depth and 2 <= found.start < found.end <= 2 + len(encoded)
    assert "hunter2hunter2" not in secret_scan.redact(text, [found])


@pytest.mark.parametrize("encoded", ["token%3Dabcdefgh12", base64.b64encode(INNER.encode()).decode(),
                                     base64.b64encode(gzip.compress(INNER.encode())).decode()])
def test_every_copy_of_an_encoded_secret_is_found(encoded):
    # The credentials are made up for the test.
    text = f"first {encoded} then {encoded} end"
    found = secret_scan.find_secrets(text)
    assert len(found) == 2 and found[0].end <= text.index(" then") < found[1].start
    assert encoded[-12:-4] not in secret_scan.redact(text, found)


@pytest.mark.parametrize("text", [
    "user: me password: ab%63defgh123 end", '{"password": "\\u0061bcdefgh12"}', "token = \\x61bcdefgh12",
    "password: token%3Aabcdefgh12"])
def test_escaped_values_are_seen_beside_their_keys(text):
    # The credentials are made up for the test.
    redacted = secret_scan.redact(text, secret_scan.find_secrets(text))
    assert "defgh12" not in redacted and "[SECRET]" in redacted


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("frame", ["{}", "see the file\n{}\nregards\n", "data: {}", "a\n  {}\n  b"])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_secrets_in_wrapped_base64_are_found(pack, frame, newline):
    # The credential is made up for the test. It lies across the first line break.
    rng = random.Random(2)
    content = " ".join(["x" * 39, "password = hunter2hunter2", *(str(rng.random()) for _ in range(9))])
    encoded = base64.b64encode(pack(content.encode())).decode()
    wrapped = newline.join(encoded[i:i + 76] for i in range(0, len(encoded), 76))
    text = frame.format(wrapped)
    found = secret_scan.find_secrets(text)
    begin = text.index(encoded[:76])
    assert any(s.start < begin + 76 < s.end for s in found)
    assert all(begin <= s.start for s in found)


# The credential is made up for the tests.
PLAIN = "password = abcdefgh123"


@pytest.mark.parametrize("content", [
    PLAIN.encode("utf-16"), PLAIN.encode("utf-16-be"), f"é {PLAIN} ü".encode("latin-1"), PLAIN.encode() + b"\0",
    b"\x01 " + PLAIN.encode(), gzip.compress(gzip.compress(PLAIN.encode()))])
@pytest.mark.parametrize("before", ["", "cfg_", "c_", "http://files.example/get/"])
def test_secrets_are_found_in_any_base64(content, before):
    encoded = base64.b64encode(content).decode()
    text = f"see {before}{encoded} there"
    found = secret_scan.find_secrets(text)
    assert found and encoded[8:-8] not in secret_scan.redact(text, found)
    assert all(4 <= s.start < s.end <= len(text) - 6 for s in found)


def test_escapes_of_escapes_are_resolved_in_one_pass():
    text = "password%" + "25" * 200_000 + "3Dabcdefgh123 \\u00253Dx"
    found = [s for s in secret_scan.find_secrets(text) if s.kind == 0]
    assert [(s.start, s.end, s.depth) for s in found] == [(0, text.index(" "), 200_001)]


def _plain_secrets(text):
    """The secrets in plain sight, found character by character."""
    def run(at, allowed):
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assign(at):
        for key in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if _lower(text[at:at + len(key)]) == key:
                end = at + len(key)
                end = run(end + (text[end:end + 1] in ("'", '"')), " ")
                if text[end:end + 1] in (":", "="):
                    end = run(end + 1, " ")
                    end += text[end:end + 1] in ("'", '"')
                    stop = run(end, string.ascii_letters + string.digits + "+/_.=-")
                    return stop, stop - end, 8
        return at, 0, 8

    def access(at):
        end = run(at + 4, string.ascii_uppercase + string.digits) if text.startswith("AKIA", at) else at
        return (end, end - at, 16) if end > at + 4 else (at, 0, 16)

    def hexadecimal(at):
        end = run(at, "0123456789abcdef")
        return end, end - at, 32

    found = []
    for kind, match in enumerate((assign, access, hexadecimal)):
        at = 0
        while at < len(text):
            end, length, least = match(at)
            if length >= least:
                found.append((at, kind, end))
            at = end if length else at + 1
    return sorted(found)


def test_secrets_in_plain_sight_equal_brute_force():
    rng = random.Random(5)
    parts = ["password", "PassWD", "secret", "token", "api_key", "apikey", "AKIA", "AKIAABCDEFGHIJKL", "=", ":", " ", "'",
             '"', "abcdef01" * 4, "abcd", "XYZ9", "é", "\n", "-", "12345678"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        found = secret_scan.find_secrets(text)
        assert [(s.start, s.kind, s.end) for s in found if s.depth == 0] == _plain_secrets(text), text


def test_secret_scan_replaces_clashing_columns(documents, nothing):
    assert secret_scan.scan_secrets(documents).where("size(secrets) > 0").count() == 0
    assert secret_scan.scan_secrets(nothing).count() == 0


def test_quality_measures_equal_brute_force(documents, nothing):
    for r in line_rules.apply_line_rules(documents).collect():
        text = r["text"] or ""
        words = SPACED.findall(text)
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))
    assert line_rules.apply_line_rules(nothing).count() == 0


def test_line_rules_judge_phrases_by_their_share_of_a_line(spark):
    rng = random.Random(3)
    prose = [_prose(rng, 11) + "." for _ in range(12)]
    notice = "Read our privacy policy first."
    rows = [(0, " ".join([*prose, notice])), (1, "\n".join([*prose, notice])), (2, notice + "\n" + prose[0][:20] + "."),
            (3, "\n".join(["Home | News.", "© 2024 Tous droits réservés.", *prose])),
            (4, "Next we walked all the way down to the old market.")]
    judged = {r["doc_id"]: r for r in line_rules.apply_line_rules(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert judged[0]["kept"] and judged[0]["clean_text"] == rows[0][1]
    assert judged[1]["kept"] and judged[1]["clean_text"] == "\n".join(prose)
    assert not judged[2]["kept"]
    assert judged[3]["clean_text"] == "\n".join(prose)
    assert judged[4]["kept"]


def test_encoding_equals_the_tokenizers_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = bpe.read_vocabulary(documents.sparkSession, path)
    reference = tokenizers.Tokenizer.from_str(vocabulary)
    rows = bpe.decode_documents(bpe.encode_documents(documents, vocabulary), vocabulary).collect()
    for r in rows:
        text = r["text"] or ""
        assert r["token_ids"] == reference.encode(text, add_special_tokens=False).ids and r["decoded_text"] == text
    for text in ("a<|endoftext|>b", "a \nb  c \n d\n e \t", " lead", "\x00 a\x1c", "don't 12½", "ab" * 99 + " " * 300):
        encoding = bpe.BytePairEncoding(vocabulary)
        (ids,) = encoding.encode_batch([text])
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids and encoding.decode(ids) == text


def test_pipeline_stages_keep_the_columns(spark, documents, tmp_path):
    tables = str(tmp_path)
    documents.where("doc_id IS NOT NULL").write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, "never seen")], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
