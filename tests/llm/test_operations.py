"""Operations on training documents against brute force, exact round trips and held-out rows."""

import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logrules.llm import (components, files, jobs, language, mixing, neighbours, pieces, quality, sharding, simhash, token_files,
                          toxicity, warc)
from logrules.llm.words import Remembering, WordMemo, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, size long, key string"
PIECES, WORDS = "piece_bpe_32k.model", "word_bpe_49k.json"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: nulls, empty and long texts, copies, near copies, repeated ids, clashing columns."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    long = " ".join(word() for _ in range(3000))
    texts = [None, "", "  \n", "one two", long, long, long + " end", "# $ % é\n\né", "\x1c a b ▁ c"]
    texts += [" ".join(word() for _ in range(rng.randint(1, 90))) + "." for _ in range(80)]
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", 1, "k")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, "null id", "xx", "s1", 1, "k")], SCHEMA).cache()


def test_mix_meets_targets_and_keeps_to_twice_the_size(spark, docs):
    found = mixing.mix(docs).collect()
    assert len(found) == docs.count() and all(r.copies in (0, 1, 2) for r in found)
    taken = Counter()
    for r in found:
        taken[r.source] += r.copies * r["size"]
    targets = {r.source: r.target for r in found}
    total = sum(r["size"] for r in found)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(taken[source] - target) < max(r["size"] for r in found)
    again = mixing.mix(docs.repartition(5)).collect()
    assert Counter(found) == Counter(again)
    assert mixing.mix(docs.where("false")).count() == 0


def test_shards_are_even_and_slots_gapless(docs):
    found = sharding.shuffle_into_shards(docs, 8).collect()
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(8)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    matrix = sharding.communication_matrix([5, 0, 7], [6, 6], 1)
    assert matrix.sum(axis=0).tolist() == [6, 6] and matrix.sum(axis=1).tolist() == [5, 0, 7]


def test_similar_fingerprints_meet_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:4]:
        for _ in range(60):
            base ^= 1 << rng.randrange(64)
            prints.add(base)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    parent = list(range(len(prints)))
    find = lambda i: i if parent[i] == i else find(parent[i])
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                parent[find(i)] = find(j)
    want = Counter(Counter(find(i) for i in range(len(prints))).values())
    nodes = spark.createDataFrame([(s,) for s in signed], "bits long").cache()
    for most in (simhash.PAIRED, 1):  # in pairs, and by shared neighbours alone
        monkeypatch.setattr(simhash, "PAIRED", most)
        links = simhash.linked_fingerprints(nodes).collect()
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
        roots = Counter(r.root for r in components.connected_components(simhash.linked_fingerprints(nodes)).collect())
        got = Counter(roots.values())
        got[1] += len(prints) - sum(roots.values())
        assert +got == want


def test_copies_form_one_component(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[5].component_id == found[4].component_id == 4
    assert found[0].component_id == found[1].component_id == found[2].component_id == 0 and found[0].bits == 0
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == len(set(kept)) and 5 not in kept and 4 in kept


def test_quality_counts_match_plain_python(docs):
    for r in quality.judge(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or len(covered) > 0.3 * len(words))


def test_token_files_hold_what_the_library_encodes(spark, docs, tmp_path):
    # Made-up texts with capitals, signs inside and around words, joined accents and the vocabulary's own marks.
    odd = ["Don't STOP,now! (it's 3.14%)...", "e\u0301te\u0301 \u0130x a\u00a0b\u2003c", "x<|endoftext|>y <|startoftext|>", "日本語 text\x1fhere"]
    rows = [(500 + n, text, None, None, 0, "k") for n, text in enumerate(odd)]
    texts = docs.unionByName(spark.createDataFrame(rows, SCHEMA))
    files = token_files.write_token_files(texts, str(tmp_path), tokenizer_file(WORDS))
    library, want, start = Tokenizer.from_file(tokenizer_file(WORDS)), Counter(), 0
    for r in texts.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        want[r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    found = token_files.read_token_files(files).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
    for r in found:
        assert r.start == start
        start += r.n_tokens


def test_words_encoded_side_by_side_keep_their_own_ids():
    tokenizer = token_files.WordTokenizer(tokenizer_file(WORDS))
    # Made up for the test: the mark between words as a word and inside one, separators that end no word, no words.
    texts = ["", f"one {tokenizer.mark} two,three", f"x{tokenizer.mark}y z", "a\x1cb c\x0bd", " \n ", "日本　語 I'LL 12"]
    want = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)] == want
    assert [np.frombuffer(ids, "<u4").tolist() for t in texts for ids in tokenizer.encode([t])] == want


def test_a_worker_remembers_the_words_of_its_current_task_only(monkeypatch):
    class Lengths(Remembering):
        def __init__(self):
            self.memo = WordMemo(lambda words: [bytes([len(w)]) for w in words], 100)

        def run(self, task):
            monkeypatch.setattr("logrules.llm.words.TaskContext.get", lambda: SimpleNamespace(taskAttemptId=lambda: task))
            self.take_room()
            return self.memo.each(["one", "three"])

    first, second = Lengths(), Lengths()
    assert first.run(1) == second.run(1) == [b"\3", b"\5"]
    assert len(first.memo) == len(second.memo) == 2  # one task uses both
    first.run(2)
    assert (len(first.memo), len(second.memo)) == (2, 0)
    assert second.run(3) == [b"\3", b"\5"] and not first.memo


def test_vocabulary_with_white_space_in_tokens_is_refused():
    with pytest.raises(ValueError, match="white space"):
        token_files.WordTokenizer(tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), len(ids), bits) == ids).all()


def test_pieces_restore_every_text(docs):
    path = tokenizer_file(PIECES)
    found = docs.select("text", pieces.encode_pieces(F.col("text"), path).alias("p")).select("text", "p.*")
    rows = found.withColumn("back", pieces.decode_pieces(F.col("ids"), path)).collect()
    assert all(r.restored and r.back == (r.text or "") for r in rows)
    model = pieces.PieceModel(path)  # searching in a window gives what searching side by side gives
    for word in ("▁international", "▁unbelievably", "éèz", "▁" + "ab" * 25):
        assert list(model.segments(word)) == np.frombuffer(model._parts([word])[0], "<i4").tolist()


def test_languages_are_told_apart_on_unseen_texts(spark):
    # Made-up languages: each has syllables of its own.
    rng = random.Random(1)
    make = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(12))
    kinds = {"aa": ["lo", "mi", "ta"], "bb": ["sch", "ung", "ver"]}
    rows = [(i, make(s), lang) for i in range(40) for lang, s in kinds.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(df.where("doc_id < 20"), tokenizer_file(PIECES))
    odd = spark.createDataFrame([(90, None, "und"), (91, "12 !?", "und")], df.schema)
    held = df.where("doc_id >= 20").unionAll(odd)
    found = held.select("lang", language.predict_language(held, *model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in found)


def test_languages_without_spaces_are_learned(spark):
    """Made-up texts: long runs of letters without a space, and a very long one."""
    rng = random.Random(5)
    signs = {"zz": "的一是不了人我在有他这中大来上", "yy": "のにはをたがでてとしれさ"}
    rows = [(i, "".join(rng.choices(letters, k=60 if i else 20_000)), lang) for i in range(40) for lang, letters in signs.items()]
    df = spark.createDataFrame([*rows, *((i, "plain words with spaces between them", "xx") for i in range(20))],
                               "doc_id long, text string, lang string")
    model = language.fit_languages(df.where("doc_id between 1 and 19"), tokenizer_file(PIECES))
    found = df.where("doc_id = 0 or doc_id >= 20").select("lang", language.predict_language(df, *model).alias("p")).collect()
    assert model[0] == ["xx", "yy", "zz"]
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in found)


def test_word_likelihood_sums_all_segmentations():
    pieces = {"▁": (0.2, 0.1), "a": (0.1, 1e-9), "b": (0.05, 0.2), "ab": (0.2, 1e-5), "▁a": (0.1, 0.01), "bab": (0.01, 0.1)}

    def total(word, k):
        if not word:
            return 1.0
        return sum((pieces[word[:n]][k] if word[:n] in pieces else language.UNKNOWN * (n == 1)) * total(word[n:], k)
                   for n in range(1, len(word) + 1) if word[:n] in pieces or n == 1)

    scorer = language.LanguageScorer(["one", "two"], pieces)
    words = ["▁", "▁abab", "▁babcabbab", "▁abababababababcc", "▁" + "ab" * 9]
    for word, data in zip(words, scorer._forward(words)):
        assert np.frombuffer(data)[:2] == pytest.approx([np.log(total(word, k)) for k in (0, 1)])
        shares = Counter()
        for piece, share in language._expected_counts(word, {p: v[0] for p, v in pieces.items()}, 4):
            shares[piece] += share
        assert sum(len(p) * n for p, n in shares.items()) == pytest.approx(len(word))
    assert np.isfinite(np.frombuffer(scorer._forward(["▁" + "xa" * 5000])[0])).all()


def test_remembered_words_take_bounded_memory():
    memo = WordMemo(lambda words: [w.encode() for w in words], 1000)
    for i in range(50):
        assert memo.joined([[f"{i}" + "x" * 10_000, "short", f"{i}"]]) == [f"{i}{'x' * 10_000}short{i}".encode()]
    assert len(memo) == 51 and sum(map(len, memo)) < 200


def test_toxicity_sees_through_disguise():
    lexicon = toxicity.ToxicityLexicon({toxicity.fold("idiot"): 5.0, toxicity.fold("trash"): 4.0}, 0.5, ("trash can",))
    assert all(lexicon.score(t) >= 0.5 for t in ("You IDIOT", "an 1d10t!", "іdіоt", "tr@sh"))
    assert all(lexicon.score(t) == 0 for t in (None, "", "fine words", "the trash can", "unidiot"))


def test_lexicon_is_learned_from_labels(spark):
    # Made-up labels: texts with the invented word are toxic.
    rng = random.Random(2)
    text = lambda bad: " ".join(rng.choices([f"w{chr(97 + i)}rd" for i in range(26)], k=15) + ["zorgle"] * bad)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon.score("a zorgle here") >= 0.5 and lexicon.score("word ward") < 0.5


def test_lexicon_learns_quoted_and_short_terms_and_exceptions(spark):
    """Made-up labels: "zug" is toxic even in quotes, but a "zug bag" is harmless."""
    rng = random.Random(3)
    text = lambda *more: " ".join([*("".join(rng.choices("bcdfgh", k=4)) for _ in range(15)), *more])
    rows = [(i, text('"zug"', "x") if i % 4 == 0 else text("zug", "bag") if i % 40 == 1 else text(), int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon.score('he said "zug" (zug)') >= 0.5 and lexicon.score("carry the zug bag home") == 0


def test_mixing_keeps_every_share():
    """Over many draws each document goes as often as its share says, whatever its size."""
    size, share, draws = [50, 20, 9, 4, 1], [0.3] * 5, 20_000
    rng = random.Random(7)
    sums = np.zeros(5)
    for _ in range(draws):
        found = np.array(mixing._trade(size, share, rng.random, True))
        assert set(found) <= {0.0, 1.0}
        sums += found
    assert sums / draws == pytest.approx(share, abs=0.015)


def test_spark_names_of_s3_are_understood(monkeypatch):
    asked = []
    monkeypatch.setattr("logrules.sources.storage.fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=asked.append)))
    for name in ("s3a://bucket/x", "s3n://bucket/x", "s3://bucket/x"):
        files.located(name)
    assert asked == ["s3://bucket/x"] * 3


def test_vectors_with_a_missing_or_infinite_part_take_no_part(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i % 7), 1.0]) for i in range(45)] + [(60, [nan, 1.0]), (61, [inf, 1.0]), (80, [None, 1.0]), (81, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.nearest_vectors(spark, str(tmp_path)).collect()
    assert {r.query_id for r in found} == {0, 20, 40} and max(r.vec_id for r in found) < 45 and len(found) == 60


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    data = rng.integers(-20, 20, (300, 6)).astype(float)
    data[50:90] = data[50]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.top_neighbours(df, F.col("vec_id") % 20 == 0, k=7).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    for q in range(0, 300, 20):
        best = sorted((-int(data[i] @ data[q]), i) for i in range(300) if i != q)[:7]
        assert [got[q, n + 1] for n in range(7)] == [(i, -s) for s, i in best]
    assert neighbours.top_neighbours(df.where("false"), F.lit(True)).count() == 0


def test_archives_are_normalised_and_read_by_offset(spark, tmp_path):
    import gzip
    page = "<p>" + "x" * 200
    pages = spark.createDataFrame([(1, "http://a/ b\n", page), (2, None, page), (3, "u", None), (4, "v", "é")],
                                  "page_id long, url string, html string")
    stream = b"".join(warc.record(**r.asDict()) for r in warc.captures(pages).collect())
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(stream))  # a single member
    source = spark.createDataFrame([(str(tmp_path / "one.warc.gz"),), (None,)], "path string")
    done = warc.normalise_archives(source, str(tmp_path / "out"))
    assert gzip.open(done.first().path).read() == stream
    found = {r.page_id: r for r in warc.read_archives(done).collect()}
    assert [found[i].record_type for i in (1, 2, 3, 4)] == ["response", "revisit", "response", "response"]
    assert found[2].refers_to == 1 and found[2].payload_digest == found[1].payload_digest
    assert found[2].payload_bytes == 203 and found[4].payload.decode() == "é" and found[3].payload_bytes == 0


def test_lexicon_learns_from_very_long_texts(spark):
    # Made-up labels on texts of 200,000 words; time must grow with their length, not its square.
    rows = [(i, f"start {i} " + "word " * 200_000, i % 2) for i in range(2)]
    assert toxicity.fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int")).weights == {}


def test_a_full_memo_does_not_compute_words_at_hand_again():
    asked = []
    memo = WordMemo(lambda words: asked.extend(words) or [w.encode() for w in words], 3)
    assert memo.each(["a", "b", "c"]) == [b"a", b"b", b"c"]
    assert memo.each(["d", "a", "e" * 100]) == [b"d", b"a", b"e" * 100]
    assert asked == ["a", "b", "c", "d", "e" * 100] and len(memo) <= 3
