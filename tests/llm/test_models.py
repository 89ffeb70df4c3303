"""Packing, vector search, language and quality."""

import os
import random

import numpy as np
from corpora import frame, prose
from pyspark.sql import functions as F

from groovelake.llm import language, quality
from groovelake.llm.inner_products import quantised, top_inner_products
from groovelake.llm.packing import ENCODED_AT_ONCE, WordEncoder, pack_documents, plan_sequences


def test_packed_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't stop., ΑΣ İx. a\x1cb é", *[prose(i, 40 * i) for i in range(12)], prose(50, 9000), "<|endoftext|> x."]
    pieces = pack_documents(frame(spark, list(enumerate(texts))).coalesce(1), path).collect()
    plain = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for number in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        assert sum(p.length for p in own) == own[0].sequence_length and [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]


def test_new_words_reach_the_tokenizer_in_small_portions():
    encoder, portions = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            portions.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    plain, encoder.tokenizer = encoder.tokenizer, Counted()
    text = " ".join(f"word{i}" for i in range(2 * ENCODED_AT_ONCE + 1))
    assert encoder.encode([text], 2)[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert sum(portions) == 2 * ENCODED_AT_ONCE + 1 and max(portions) <= ENCODED_AT_ONCE


def test_new_words_of_letters_share_a_text_for_the_tokenizer():
    encoder, sent = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    plain, encoder.tokenizer = encoder.tokenizer, Counted()
    words = sorted(set(prose(7, 3000).split()))
    texts = [" ".join(words) + " Don't l'été, (x).y... don't!?", "ΑΣ Σίσυφος", " ,a. b\u0301 \n", ""]
    assert [ids.tolist() for ids in encoder.encode(texts, 2)] == [[*plain.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert len(words) > 1000 and len(sent) < 20
    # Texts that must go through the tokenizer whole are not remembered.
    assert not any(" " in word for word in encoder.number)


def test_planned_sequences_are_full():
    chance = random.Random(3)
    lengths = [chance.choice([1, 7, 300, 512, 513, 2500, 4096, 9001]) for _ in range(500)]
    planned = plan_sequences(lengths)
    assert all(sum(n for _, _, n in pieces) == size and size & (size - 1) == 0 for size, pieces in planned)
    assert sum(size for size, _ in planned) == sum(lengths)


def test_top_inner_products_match_brute_force(spark):
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(300, 6)) * chance.uniform(0.1, 3, size=(300, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")])]
    table = frame(spark, rows, "vec_id long, embedding array<double>").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(table, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = {}
    for query in range(0, 300, 50):
        best = sorted((-int(whole[i] @ whole[query]), i) for i in range(300) if i != query)[:10]
        want |= {(query, k + 1): (i, -score) for k, (score, i) in enumerate(best)}
    assert got == want
    assert top_inner_products(table.where("vec_id > 900"), F.lit(True)).count() == 0


def labelled(name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return folder, {r.doc_id: r for r in name.collect()}


def test_language_on_held_out_documents(spark):
    folder, truth = labelled(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")))
    got = [r for r in language.document_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id].lang for r in got]) > 0.95
    odd = language.identify_languages(frame(spark, [(1, None), (2, "12 !"), (None, "the")]), (("en", "the and of " * 20), ("de", "der und das " * 20)))
    assert [(r.doc_id, r.lang_pred) for r in odd.collect()] == [(1, "und"), (2, "und"), (None, "en")]


def test_languages_of_many_scripts_keep_all_their_characters(spark):
    """Made-up languages: two share 600 ideographs in different orders, two use letters beyond the basic plane."""
    def text(first, letters, step, seed, words):
        chance = random.Random(seed)
        starts = [chance.randrange(letters) for _ in range(words)]
        return " ".join("".join(chr(first + (start + k * step) % letters) for k in range(4)) for start in starts)

    made = {"aa": (0x4E00, 600, 1), "ab": (0x4E00, 600, 7), "ba": (0x10330, 26, 1), "bb": (0x10400, 26, 1), "ca": (0x61, 26, 3)}
    rows = [(i, lang, text(*made[lang], i, 150)) for i, lang in enumerate(sorted(made) * 24)] + [(1000, "dd", "wxyz " * 20_000), (1004, "dd", "wxyz " * 20_000)]
    docs = frame(spark, rows, "doc_id long, lang string, text string")
    samples = language.language_samples(docs)
    assert [lang for lang, _ in samples] == [*made, "dd"]
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, samples).collect()}
    assert got == {i: lang for i, lang, _ in rows}
    empty = docs.where("doc_id < 0")
    assert language.language_samples(empty) == () and language.identify_languages(empty, ()).count() == 0


def test_quality_on_held_out_documents(spark):
    folder, truth = labelled(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet")))
    got = [r for r in quality.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id].quality for r in got]) > 0.95
    chain = quality.fit_quality(frame(spark, []), frame(spark, [], "doc_id long, quality int"))
    assert [r.q for r in quality.score_quality(frame(spark, [(1, None), (None, "")]), chain, "q").collect()] == [0.5, 0.5]
