"""Languages, toxicity, encoding, sketches, lengths and mixing."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import brute
import numpy as np
import pytest
import sentencepiece
from texts import odd_texts, prose
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from salesline.llm import language_id, mixing, piece_codec, sketches, token_lengths, toxicity

# Made-up prose: words drawn from a few common words of each language.
COMMON = {
    "en": "the of and that with from this have were which their would",
    "de": "der die und nicht mit sich auf eine werden auch nach über",
    "fr": "les des une que pour dans avec sur sont plus cette être",
    "es": "los las una que por con para como pero sus más está",
}


def labelled_prose(lang: str, seed: int) -> str:
    return " ".join(random.Random(seed).choices(COMMON[lang].split(), k=40))


def test_languages_of_held_out_rows(spark, documents):
    rows = [(i, labelled_prose(lang, i), lang) for i, lang in enumerate(list(COMMON) * 40)]
    rows += [(1000, None, "en"), (1001, "123 !?", "de"), (1002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.train_languages(docs)).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[:160])
    assert {found[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}
    nothing = language_id.train_languages(docs.where("lang is null"))
    assert language_id.identify_languages(docs, nothing).where("lang_pred != 'und'").count() == 0


def test_toxicity_contexts():
    model = toxicity.ToxicityModel()
    aimed, plain, negated, reported, clean, none = model.scores(
        ["You are an idiot.", "An idiot walked by.", "You are not an idiot.", "They said you are an idiot.", "A fine day.", None]
    )
    assert aimed > plain > negated > clean and plain > reported > clean and clean == none


def test_toxicity_tells_clauses_with_the_same_words_apart():
    # Made-up sentences; each pair has the same words.
    model = toxicity.ToxicityModel()
    pairs = [
        ("Burn you, I will.", "I will burn. You?"),
        ("The idiot is you.", "You. The idiot is."),
        ("I will kill you.", "Kill, I will. You."),
        ("You idiot, he said.", "He said you idiot."),
        ("You are an idiot, not me.", "You are not an idiot, me."),
    ]
    for hostile, harmless in pairs:
        assert model.scores([hostile])[0] > model.scores([harmless])[0], hostile


def test_toxicity_learns_how_much_a_clause_matters(spark, documents):
    # Made-up rows: the same insults are toxic when aimed at the reader, and harmless in reports and denials.
    pick = random.Random(8)
    frames = [("you are a {} and {}", 1), ("what a {} you are", 1), ("she wrote {} and {} there", 0), ("nobody is a {} here", 0)]
    rows, toxic = [], {}
    for i in range(800):
        frame, toxic[i] = frames[pick.randrange(4)]
        rows.append((i, f"{prose(i, 20)}. {frame.format(pick.choice(['moron', 'loser', 'clown']), 'stupid')}. {prose(i + 900, 20)}"))
    model = toxicity.train_toxicity(documents(rows), spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int"))
    rest = [(i, t) for i, t in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    right = sum((score >= toxicity.THRESHOLD) == toxic[i] for (i, _), score in zip(rest, model.scores(t for _, t in rest)))
    assert len(rest) > 100 and right >= 0.98 * len(rest)


def test_toxicity_learns_inflected_words_from_labels(spark, documents):
    rows = [(i, prose(i, 60) + (f" blorkin{i % 7} {prose(i + 999, 5)} blorkat{i % 5}" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(rows), labels)
    found = toxicity.score_toxicity(documents(rows + [(500, None), (501, "")]), model).collect()
    wrong = [r for r in found if r.predicted != int(r.doc_id < 400 and r.doc_id % 4 == 0)]
    assert len(found) == 402 and len(wrong) <= 4


def test_encoding_equals_the_library(documents, monkeypatch):
    model = piece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = odd_texts() + [(30, "  two  spaces "), (31, "<s> a </s> <unk>\0"), (32, "▁a▁ b"), (33, "　①ﬁ́")]
    texts = dict(rows)
    for r in piece_codec.digest_encodings(documents(rows), model).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() and r.n_tokens == len(ids)
        assert r.decoded_sha256 == brute.sha(library.decode(ids)) and r.covered_bytes == len((texts[r.doc_id] or "").encode())
    monkeypatch.setattr(piece_codec, "PIECES_AT_ONCE", 500)
    coded = piece_codec.encode_documents(documents(rows), model, ("doc_id",))
    assert coded.count() == len(rows) and piece_codec.encode_documents(documents([]), model).count() == 0
    for r in coded.withColumn("text", piece_codec.decode_column(F.col("ids"), model)).collect():
        data = (texts[r.doc_id] or "").encode()
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends)) == data
        assert r.text == library.decode(r.ids)


def test_compiled_character_map():
    rules = model_format.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    proto = model_format.ModelProto()
    proto.ParseFromString(piece_codec.read_model())
    proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    model = proto.SerializeToString()
    codec, library = piece_codec.Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for _, t in odd_texts() if t and len(t) < 5000] + ["  ﬁ  Ａ　① ", "a\t b  "]
    for text, (ids, at) in zip(texts, codec.encode(texts)):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert (np.diff(at) >= 0).all() and at[-1] <= len(text.encode())


def test_sketches_of_versions_and_neighbours(spark):
    texts = [(i, t or "") for i, t in odd_texts()]
    changed = {i: f"{t[: len(t) // 2]} {prose(i, 40)}" for i, t in texts}
    rows = [(i, t, changed[i], i % 3, 0) for i, t in texts] + [(1, texts[0][1], "", 0, 1), (20, None, None, 7, 0), (20, None, None, 7, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other_text string, series int, place int").withColumn("own", F.lit("x"))
    found = sketches.sketch_neighbours(docs).collect()
    assert len(found) == len(rows) - 1
    by_id, known = {r.doc_id: r for r in found}, dict(texts)
    for i, text in texts:
        following = i + 3 if i + 3 in known else 1 if i % 3 == 0 else i
        r = by_id[i]
        assert r.n_chars == len(text)
        assert r.near_other == pytest.approx(brute.likeness(text, changed[i]), abs=0.15)
        assert r.near_next == pytest.approx(brute.likeness(text, known[following]), abs=0.15)
        assert r.shingles == pytest.approx(len(brute.shingles(text)), rel=0.3)
    assert by_id[1].fingerprint == by_id[3].fingerprint != by_id[4].fingerprint
    assert (by_id[20].n_chars, by_id[20].near_other, by_id[20].near_next) == (0, 1, 1)
    assert sketches.sketch_neighbours(docs.limit(0)).count() == 0


def test_merged_sketches_and_containment(documents):
    small, large = prose(1, 2000, 10**6), prose(1, 2000, 10**6) + " " + prose(2, 2000, 10**6)
    pair = documents([(1, small)]).select(sketches.sketch(F.lit(small)).alias("a"), sketches.sketch(F.lit(large)).alias("b"))
    r = pair.select(sketches.containment(F.col("a"), F.col("b")), sketches.containment(F.col("b"), F.col("a")), (sketches.merge(F.col("a"), F.col("b")) == F.col("b"))).first()
    assert r[0] > 0.8 and r[1] == pytest.approx(0.5, abs=0.15) and r[2]


def test_context_limits(documents):
    rows = odd_texts()
    ranks = token_lengths.read_ranks()
    encoding = token_lengths._encoding(ranks)
    lengths = [len(encoding.encode_ordinary(t or "")) for _, t in rows]
    limits = token_lengths.context_limits(token_lengths.length_histogram(documents(rows), ranks)).cache()
    for r in limits.collect():
        assert r.documents == lengths.count(r.n_tokens) and r.longer_documents == sum(n > r.n_tokens for n in lengths)
        assert r.kept_tokens == sum(min(n, r.n_tokens) for n in lengths) and r.kept_tokens + r.lost_tokens == sum(lengths)
    asked = {r.context_limit: r for r in token_lengths.at_limits(limits, [10, 777, 10**7]).collect()}
    assert all(r.kept_tokens == sum(min(n, k) for n in lengths) for k, r in asked.items())
    middle = token_lengths.length_quantiles(limits, [0.5]).first().n_tokens
    assert middle == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_tokens_of_long_white_space(documents):
    ranks = token_lengths.read_ranks()
    encoding = token_lengths._encoding(ranks)
    for text in ("a" + " " * 150_000 + "b c", " \n" * 60_000 + "x", "a b" + "\t" * 120_000, " " * 100_000, "a" + "\u3000 " * 50_000 + "\n\nend"):
        assert token_lengths.count_tokens(text, encoding) == len(encoding.encode_ordinary(text))
    rows = [(1, "a" + " " * 2_000_000 + "b"), (1, "a" + " " * 2_000_000 + "b"), (2, None)]
    found = token_lengths.length_histogram(documents(rows), ranks).collect()
    assert sorted((r.n_tokens, r.documents) for r in found) == [(0, 1), (2_000_001, 2)]
    assert token_lengths.context_limits(token_lengths.length_histogram(documents([]), ranks)).count() == 0


def test_mix_of_sources_that_share_ids(spark):
    # Source a is taken less than once and b three times; every id stands in both.
    rows = [(i, prose(i, 20), "a") for i in range(400)] + [(i % 40, prose(i, 5), "b") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"_repeat": F.lit(1), "repeats": F.lit("x"), "threshold": F.lit(2)})
    targets, taken = brute.mix_targets({"a": 8_000, "b": 200}, (1, 20)), defaultdict(int)
    mixed = mixing.take_mix(docs, (1, 20))
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        taken[r.source] += len(brute.words(r.text))
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)


def test_source_mix(spark):
    pick = random.Random(5)
    rows = [(i, prose(i, pick.randrange(1, 30)), pick.choice(["a", "b", "ü", "z", None, ""])) for i in range(1500)]
    rows += [(9000 + i, prose(i, 10), "tiny") for i in range(3)] + [(9100, None, "void"), (9101, "", "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(brute.words(text))
    targets, source_of, texts = brute.mix_targets(sizes), {i: s for i, _, s in rows}, {i: t for i, t, _ in rows}
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.size == len(brute.words(texts[r.doc_id])) and r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source]) and r.taken <= 3 * r.size
    assert all(abs(taken[s] - targets[s]) <= 15 for s in sizes)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    less = {r.doc_id: r.taken for r in mixing.mix_sources(docs, share=0.5).collect()}
    assert all(less[r.doc_id] <= r.taken for r in found)
    assert mixing.take_mix(docs).count() == sum(r.repeats for r in found)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
