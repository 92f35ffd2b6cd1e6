"""Document operators against brute-force versions, exact round trips and known rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import fingerprints, language, near_duplicates, packing, personal_data, quality_rules
from meterflow.llm.bpe import WordEncoder, encode_documents, library_encoder, vocabulary_path
from meterflow.llm.components import connected_components
from tests.llm.conftest import prose

DOCUMENTS = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ------------------------------------------------------------------ tokens


def test_encoding_equals_the_library():
    own, other = WordEncoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path())
    dice = random.Random(5)
    letters = "aaabcdeinthor nst's't́éÉΣςİßΑ1²½_-!?.\x1c\x1f\x85\xa0 漢字🎉\n\t"
    texts = ["".join(dice.choice(letters) for _ in range(dice.randint(0, 30))) for _ in range(3000)]
    texts += ["", "a<|endoftext|>b", "x" * 5000, "The the THE the. The, the!"]
    # Special tokens are only those in their own case, whatever came before them.
    marks = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "<|startoftext|>", " ", "a", "B.", "!", "é"]
    texts += ["".join(dice.choice(marks) for _ in range(dice.randint(0, 9))) for _ in range(2000)]
    for text, ids in zip(texts, own.encode_all(texts), strict=True):
        expected = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert own.decode(ids) == other.decode(expected, skip_special_tokens=False)
    assert list(library_encoder(vocabulary_path()).encode_all(texts)) == list(own.encode_all(texts))


def test_packing_is_gapless_and_tight():
    dice = random.Random(1)
    for _ in range(300):
        lengths = np.array([dice.randint(1, 16) for _ in range(dice.randint(0, 40))], int)
        sequence, offset = packing.best_fit_decreasing(lengths, 16)
        rooms: list[int] = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits, key=lambda i: rooms[i])] -= length
            else:
                rooms.append(16 - length)
        assert len(set(sequence.tolist())) == len(rooms)
        for number in set(sequence.tolist()):
            at = 0
            for start, length in sorted(zip(offset[sequence == number], lengths[sequence == number], strict=True)):
                assert start == at
                at += length
            assert at <= 16


def test_pieces_cover_every_document(odd_documents):
    rows = packing.pack_documents(odd_documents, pieces_per_task=20).collect()
    own = Tokenizer.from_file(vocabulary_path())
    text = odd_documents.where("doc_id = 7").first().text
    ids = np.array([*own.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
    seventh = [r for r in rows if r.doc_id == 7]
    assert [(r.piece, r.start, r.length, r.ids_crc32) for r in seventh] == [(0, 0, len(ids) // 4, zlib.crc32(ids))]
    long = sorted((r.start, r.length) for r in rows if r.doc_id == 5)
    assert len(long) == 30 and long[0] == (0, 2048) and sum(n for _, n in long) == 60_001
    assert Counter(r.length for r in rows if r.doc_id in (2, 3, 4)) == {1: 3}
    assert max(Counter(r.sequence_id for r in rows).values()) > 1


# ------------------------------------------------------------------ quality


def test_statistics_equal_a_plain_count(spark, odd_documents):
    dice = random.Random(2)
    rows = [(i, "".join(dice.choice(["a ", "b ", "c", "\n", "|", "# "]) for _ in range(dice.randint(0, 120)))) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCUMENTS).union(odd_documents.select("doc_id", "text"))
    for row in quality_rules.with_statistics(docs).collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        expected = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]
        assert [row["_stats"][c] for c in quality_rules.COUNTS] == expected


def test_rules_reject_junk_and_keep_prose(spark):
    good = [(i, prose("en", i)) for i in range(60)]
    bad = [(100 + i, re.sub(" ", " | ", prose("de", i, 30))) for i in range(60)]
    docs = spark.createDataFrame(good + bad, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i < 100), None) for i, _ in good + bad] + [(None, 0, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge_documents(docs, labels).collect()
    assert all(r.kept == (r.doc_id < 100) for r in judged if not r.base_failed)
    assert {r.kept for r in judged} == {True, False}
    assert all(not r.kept for r in judged if r.base_failed)


def test_quality_of_odd_rows_without_labels(odd_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality_rules.judge_documents(odd_documents, labels).where("kept").collect()}
    assert quality_rules.keep_good_documents(odd_documents.limit(0), labels).count() == 0


# ------------------------------------------------------------------ fingerprints


def test_fingerprints_find_shared_passages(spark):
    docs = [(i, prose("en", i, 80)) for i in range(12)] + [(20, "one"), (30, ""), (40, "one")]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(docs, DOCUMENTS)).collect()}
    for at, (doc_id, text) in enumerate(docs):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + docs[(at + 1) % len(docs)][1][:cut]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id].n_chars == len(text)
    assert rows[20].fingerprint == rows[40].fingerprint != rows[30].fingerprint == ""
    assert all(rows[i].near_edited > rows[i].near_next for i in range(12))
    passage = prose("de", 1, fingerprints.WINDOW + fingerprints.RUN_WORDS - 1)
    pair = spark.createDataFrame([(f"{prose('en', 1)} {passage} {prose('en', 2)}", f"{passage} {prose('en', 5)}")], "a string, b string")
    kept = [fingerprints.kept_hashes(fingerprints.winnow(c)) for c in ("a", "b")]
    assert pair.select(F.size(F.array_intersect(*kept))).first()[0] >= 1


def test_kept_hashes_are_rightmost_minima(spark):
    text = "a b c a b c a b c a b c a b c d"
    kept = spark.createDataFrame([(text,)], "t string").select(fingerprints.winnow("t")).first()[0]
    hashes = Counter(v >> 30 for v in kept)
    places = [(1 << 30) - 1 - (v & ((1 << 30) - 1)) for v in kept]
    assert places == sorted(places) and places[0] >= 5 - 1 and len(hashes) <= 4


def test_fingerprints_of_odd_rows(odd_documents):
    assert {r.doc_id for r in fingerprints.compare_with_edits(odd_documents).collect()} == {1, 2, 3, 4, 5, 6, 7}
    assert fingerprints.compare_with_edits(odd_documents.limit(0)).count() == 0


# ------------------------------------------------------------------ languages


def test_languages_of_held_out_texts(spark, odd_documents):
    rows = [(i, prose(lang, i), lang) for i in range(80) for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 60"))
    held = language.identify_languages(docs.where("doc_id >= 60"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in held)
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(odd_documents, model).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {2, 3, 4, 6}
    nothing = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs.limit(3), nothing).collect()} == {"und"}


def test_phrase_counts_equal_a_plain_parse():
    dice = random.Random(3)
    sample = "".join(dice.choice("abc ") for _ in range(300))
    table = language.parse_table(language.symbols(sample))
    known = language.symbols(sample).tobytes()
    for _ in range(50):
        text = language.symbols("".join(dice.choice("abcd ") for _ in range(dice.randint(1, 200)))).tobytes()
        count, start = 1, 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in known:
                # The phrase ends before this symbol; one that never occurs is skipped.
                count += 1
                start = end - 1 if text[end - 1 : end] in known else end
        assert language.count_phrases([table], [np.frombuffer(text, np.uint8)])[0, 0] == count


# ------------------------------------------------------------------ near duplicates


def _shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def test_classes_equal_all_pairs(spark):
    dice = random.Random(4)
    syllables = ["ba", "ke", "lo", "mi", "tu", "sa", "re", "no"]
    word = lambda: "".join(dice.choice(syllables) for _ in range(3))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(200)]
        texts += [" ".join(base)] * dice.randint(1, 2)
        for changes in (1, 2, 3, 60)[: dice.randint(0, 4)]:
            copy = list(base)
            for _ in range(changes):
                copy[dice.randrange(200)] = word()
            texts.append(" ".join(copy))
    rows = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)).collect()}
    parts, leader = [_shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(parts[i] & parts[j]) >= 0.8 * len(parts[i] | parts[j]):
                old, new = max(leader[i], leader[j]), min(leader[i], leader[j])
                leader = [new if x == old else x for x in leader]
    assert rows == dict(enumerate(leader))


def test_large_group_of_edited_copies_is_one_class(spark):
    # Copies differ more from each other than from the text they were made of.
    dice = random.Random(6)
    base = [f"w{dice.randrange(10**6)}" for _ in range(200)]
    texts = [" ".join(base)]
    for _ in range(2000):
        copy = list(base)
        for place in dice.sample(range(200), 3):
            copy[place] = f"x{dice.randrange(10**6)}"
        texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)).collect()
    assert len(rows) == 2001 and {r.class_id for r in rows} == {0}


def test_blocks_bring_all_classes_of_a_bucket_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 5)
    class_of = {bytes([i]): bytes([i if i < 12 else 12]) for i in range(40)}
    members = spark.createDataFrame([(1, k, 1) for k in class_of], "bucket long, key binary, bytes long")
    classes = spark.createDataFrame(list(class_of.items()), "node binary, component binary")
    mixed = near_duplicates.mixed_buckets(members, classes)
    blocks: dict[tuple, list] = {}
    for row in near_duplicates.across_blocks(mixed).collect():
        blocks.setdefault((row.ask_block, row.block), []).append((bytes(row.key), row.asks))
    met = {frozenset((a, b)) for rows in blocks.values() for a, asks in rows if asks for b, _ in rows}
    assert len(blocks) == 8 * 3
    assert all(frozenset((a, b)) in met for a in class_of for b in class_of if class_of[a] != class_of[b])


def test_samples_do_not_depend_on_the_batch():
    dice = random.Random(3)
    texts = [" ".join(str(dice.randrange(5000)) for _ in range(n)) for n in (700, 9000, 40, 6000)]

    def drawn(batch: list[str]) -> list[list[int]]:
        text, shingle, count = near_duplicates.text_shingles(batch)
        return near_duplicates.weighted_samples(text, shingle, count.astype(float), len(batch)).tolist()

    assert drawn(texts) == [drawn([t])[0] for t in texts]


def test_near_duplicates_of_odd_rows(odd_documents):
    rows = near_duplicates.near_duplicate_classes(odd_documents).collect()
    assert len(rows) == 9 and {r.class_id for r in rows} == {1, 2, 3, 4, 5, 6, 7, None}
    assert near_duplicates.drop_near_duplicates(odd_documents).count() == 9
    assert near_duplicates.near_duplicate_classes(odd_documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (None, 3), (5, 4)]
    found = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert sorted((r.node, r.component) for r in found) == [(i, 0) for i in range(31)] + [(100 + i, 100) for i in range(20)]


# ------------------------------------------------------------------ personal data

# Made-up addresses and numbers for the tests.
PERSONAL = "Mail kim@mail.example.com or +1 (614) 555-0199 4111111111111111; host 10.0.0.7, not 999.1.1.1 or 4111111111111112."


def test_personal_data_is_found_and_masked(spark, odd_documents):
    docs = spark.createDataFrame([(1, PERSONAL), (2, 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" in 1998'), (3, None)], DOCUMENTS)
    found = {r.doc_id: [(s.kind, r_text[s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect() for r_text in [dict(docs.collect())[r.doc_id]]}
    assert ("email", "kim@mail.example.com") in found[1] and ("ip", "10.0.0.7") in found[1]
    assert ("phone", "+1 (614) 555-0199") in found[1] and ("card", "4111111111111111") in found[1]
    assert found[2] == [("secret", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b")] and found[3] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[2] == 'token = "[SECRET]" in 1998' and masked[3] is None
    assert "999.1.1.1 or 4111111111111112" in masked[1]
    assert personal_data.mask_personal_data(odd_documents).columns == odd_documents.columns


def test_exact_patterns_equal_the_plain_ones():
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    dice = random.Random(7)
    for _ in range(5000):
        text = "".join(dice.choice("a@.1%_ 2-") for _ in range(dice.randint(0, 25)))
        expected = [("email", *m.span()) for m in re.finditer(email, text)]
        expected += [("ip", *m.span()) for m in re.finditer(ip, text) if all(int(n) <= 255 for n in m[0].split("."))]
        assert [s for s in personal_data.base_spans(text) if s[0] in ("email", "ip")] == expected


def test_likeliest_states_equal_a_full_search():
    model = personal_data.RandomField(personal_data.LABELLED.splitlines())
    known = [w for line in personal_data.LABELLED.splitlines() for w in personal_data._read_marked(line)[0]] + ["zebra", "Über", "x1"]
    dice = random.Random(8)
    texts = [[dice.choice(known) for _ in range(dice.randint(0, 12))] for _ in range(500)]
    lengths = np.array([len(t) for t in texts])
    got = np.split(model.decode([w for t in texts for w in t], lengths), np.cumsum(lengths)[:-1])
    for text, states in zip(texts, got, strict=True):
        if not text:
            continue
        scores = model.weights[model._features(*model._context(text, np.array([len(text)])))].sum(1)
        best, came_from = scores[0], []
        for row in scores[1:]:
            reach = best[:, None] + model.steps
            came_from.append(reach.argmax(0))
            best = reach.max(0) + row
        path = [int(best.argmax())]
        for back in reversed(came_from):
            path.append(int(back[path[-1]]))
        assert states.tolist() == path[::-1]


def test_short_stretches_do_not_take_the_steps_of_a_long_one():
    added = []

    class Steps(np.ndarray):
        """Notes how many numbers each addition to the table gives."""

        def __array_ufunc__(self, ufunc, method, *inputs, **options):
            out = getattr(ufunc, method)(*map(np.asarray, inputs), **options)
            added.append(out.size)
            return out

    model = personal_data.RandomField(personal_data.LABELLED.splitlines())
    model.steps = model.steps.view(Steps)
    lengths = np.array([300] + [2] * 400)
    assert model.decode(["555-0143"] * lengths.sum(), lengths).any()
    assert sum(added) <= lengths.sum() * model.steps.size


def test_secrets_without_digits_and_long_texts():
    model = personal_data.RandomField(personal_data.LABELLED.splitlines())
    # Made-up passwords.
    found = personal_data.find_spans(["the password: PurpleMonkeyDishwasher was", "the JavaScriptFoundation was"], model)
    assert [[s[:3] for s in spans] for spans in found] == [[("secret", 14, 36)], []]
    began = time.process_time()
    personal_data.find_spans(["1" * 300_000, "a" * 300_000 + "@", "1." * 100_000], model)
    assert time.process_time() - began < 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_encoding_of_odd_rows(odd_documents):
    rows = encode_documents(odd_documents).collect()
    assert len(rows) == 9 and Counter(len(r.ids) for r in rows)[0] == 3
    assert encode_documents(odd_documents.limit(0)).count() == 0
