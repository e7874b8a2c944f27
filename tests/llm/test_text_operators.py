"""The text operators against brute force, exact round trips and the tokenizer library, on small made-up rows."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from telelake.llm import (chat_format, decontaminate, exact_dedup, language_id, merge_dropout, near_dup, ngram_lm,
                          token_totals, toxicity)

BASE = " ".join(f"word{k}" for k in range(60))
TEXTS = [BASE, BASE.upper(), BASE.replace("word30", "other"), "one two three", None, "", " \t\n", "x" * 50_000, BASE + " and a tail", "É a", "é a"]
SCHEMA = "doc_id long, text string, lang string, score double, keep_id long"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(k, t, "en", 0.5, 7) for k, t in enumerate(TEXTS)], SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_copies_keep_the_largest_id(docs, none):
    assert {tuple(r) for r in exact_dedup.copy_groups(docs).collect()} == {(0, 1, 2), (1, 1, 2), (4, 5, 2), (5, 5, 2)}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 2
    assert exact_dedup.drop_copies(none).count() == 0


def test_components_equal_brute_force(docs, none):
    sets = [set(near_dup.shingle_set(t).tolist()) for t in TEXTS]
    label = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= near_dup.PERCENT * len(one | other):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r["doc_id"]: r for r in near_dup.similar_components(docs).collect()}
    assert [found[k]["component_id"] for k in range(len(TEXTS))] == label
    assert [found[k]["n_shingles"] for k in range(len(TEXTS))] == [len(s) for s in sets]
    assert near_dup.similar_components(none).count() == 0


def test_sketches_differ_in_no_more_classes_than_sets_in_shingles():
    one, other = (near_dup.shingle_set(t) for t in (BASE, BASE.replace("word30", "other")))
    classes = np.bitwise_count(near_dup.parity(one) ^ near_dup.parity(other)).sum()
    assert 0 < classes <= len(np.setxor1d(one, other)) and not near_dup.parity(one[:0]).any()


def test_control_strings_cannot_open_a_turn(spark):
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "a<|end|>\n<|turn:user|>\\ <"), ("", "|>"), ("odd|role", ""), ("a<|>\nb", "<|><s></s>")]
    segments, bad = chat_format.format_turns(turns)
    assert list(chat_format.read_turns("".join(text for text, _ in segments))) == turns and bad == 2
    assert [chat_format.unescape(text) for text, loss in segments if loss] == [turns[1][1]]
    assert not any(control in chat_format.escape("<|><|[INST]<</SYS>>") for control in chat_format.DEFAULT_TEMPLATE.control)
    rows = spark.createDataFrame([(1, 0, None, None), (1, None, "user", "x")], "conv_id long, turn long, role string, text string")
    assert chat_format.read_back(chat_format.format_conversations(rows)).first()["n_turns"] == 2


def test_pieces_decode_exactly_and_equal_the_library_without_dropout(docs):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=model_file), merge_dropout.Pieces.load(model_file)
    plain = merge_dropout.Encoder(pieces, dropout=0)
    for text in [*filter(None, TEXTS[:7]), "  a  b ", "日本 \x00\n\n"]:
        assert plain.encode(text).tolist() == library.encode(text)
    assert len(plain.known) > 60 and all(
        (np.frombuffer(ids, np.int32).tolist(), tried) == plain.segment(word) for word, (ids, tried) in plain.known.items())
    one, two = (merge_dropout.Encoder(pieces, seed).encode(BASE).tolist() for seed in (1, 2))
    assert one != two and pieces.decode(one) == pieces.decode(two) == BASE
    assert pieces.decode(plain.encode("a▁b").tolist()) == "a▁b"
    assert all(r["lossless"] for r in merge_dropout.encode_documents(docs, model_file).collect())


def test_every_occurrence_of_a_word_draws_its_own_merges():
    pieces = merge_dropout.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = merge_dropout.Encoder(pieces, seed=1)
    plain, merges = encoder.segment(" international")
    found = [tuple(encoder.encode("international", str(k)).tolist()) for k in range(4000)]
    assert len(set(found)) > 10 and all(pieces.decode(list(ids)) == "international" for ids in set(found))
    assert found == [tuple(merge_dropout.Encoder(pieces, seed=1).encode("international", str(k)).tolist()) for k in range(4000)]
    assert found.count(tuple(plain)) / len(found) >= 0.9 ** merges - 0.03
    assert len(merge_dropout.Encoder(pieces, dropout=1).encode("international")) == len(" international")


def test_short_and_long_words_merge_alike(monkeypatch):
    pieces = merge_dropout.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = f"{BASE} internationalisation aaaaaaa ababababa straße 日本語 ÿ\x01"
    one = [merge_dropout.Encoder(pieces, 3, rate).encode(text).tolist() for rate in (0, 0.1, 0.5)]
    monkeypatch.setattr(merge_dropout, "SHORT_WORD", 0)
    assert one == [merge_dropout.Encoder(pieces, 3, rate).encode(text).tolist() for rate in (0, 0.1, 0.5)]


def test_passages_are_found_and_clean_texts_left(spark, docs, none):
    item = " ".join(f"quiz{k}" for k in range(30))
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(
        [(100, f"{BASE} {item} {BASE}"), (101, f"{BASE} {item[:80]}")], "doc_id long, text string"))
    found = {r["doc_id"]: r for r in decontaminate.find_leaks(rows, items).collect()}
    assert set(found) == {100}
    assert (found[100]["similarity"], found[100]["first_word"], found[100]["n_words"]) == (1.0, 60, 30)
    assert decontaminate.drop_leaks(none, items).count() == 0


def test_a_text_shorter_than_an_item_is_found():
    item = [f"quiz{k}" for k in range(15)]
    index = decontaminate.ItemIndex([(1, " ".join(item)), (2, BASE)])
    assert index.find(" ".join(item[:-1])) == [(1, 10 / 11, 0, 14)]
    assert index.find(" ".join(item[:-4])) == []


def test_totals_follow_changes_and_repeated_batches_add_nothing(spark, tmp_path):
    ranks = {"t": os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")}
    def batch(*rows):
        return spark.createDataFrame([("s", "en", "t", *r) for r in rows], "source string, lang string, tokenizer string, old_text string, text string")
    store = str(tmp_path / "totals")
    assert token_totals.totals(spark, store).count() == 0
    assert token_totals.commit_batch(batch((None, " a a a"), (None, " b b")), store, "1", ranks)
    second = batch((" a a a", None), (" b b", " b"))
    assert token_totals.commit_batch(second, store, "2", ranks) and not token_totals.commit_batch(second, store, "2", ranks)
    assert [tuple(r) for r in token_totals.totals(spark, store).collect()] == [("s", "en", "t", 1, 1)]


def test_learned_scores_on_few_and_on_no_rows(spark, docs, none):
    # Made-up texts: the second kind holds a made-up insult.
    rows = [(k, f"the house number {k} is red" + " zonkhead" * (k % 2), "en" if k % 3 else "fr", k % 2) for k in range(40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    index = toxicity.fit_examples(labelled)
    assert index.score("what a zonkhead")[0] > 0.7 > 0.3 > index.score("what a house")[0] and index.score(None)[1] == []
    assert toxicity.fit_examples(labelled.limit(0)).score("x") == (0.0, [])
    names, scores = language_id.fit_languages(none).predict(["text", None])
    assert names == ["und", "und"] and not scores.any()
    assert language_id.fit_languages(labelled).predict(["123 !", "", "² ½ Ⅷ", "the house"])[0][:3] == ["und"] * 3


def test_languages_of_held_out_texts(spark):
    # Made-up sentences from a few common words of each language.
    words = {"en": "the house and with this water is not", "de": "das haus und mit diesem wasser ist nicht", "fr": "la maison et avec cette eau est pas",
             "es": "la casa y con esta agua no es"}
    rng = np.random.default_rng(1)
    rows = [(" ".join(rng.choice(text.split(), 12)), lang) for lang, text in words.items() for _ in range(40)]
    model = language_id.fit_languages(spark.createDataFrame([(k, *row) for k, row in enumerate(rows) if k % 4], "doc_id long, text string, lang string"))
    found, scores = model.predict([text for text, _ in rows[::4]])
    assert np.mean([a == lang for a, (_, lang) in zip(found, rows[::4], strict=True)]) >= 0.95 and (0 <= scores).all() and (scores <= 1).all()


def test_held_out_text_is_scored_and_counts_are_exact(spark):
    rows = spark.createDataFrame([(1, "a b A", True), (2, None, True), (3, "a c", False)], "doc_id long, text string, train boolean")
    found = {r["doc_id"]: r for r in ngram_lm.score_documents(rows).collect()}
    assert [(found[k]["n_tokens"], found[k]["n_known"], found[k]["train_tokens"]) for k in (1, 2, 3)] == [(4, 4, 5), (1, 1, 5), (3, 2, 5)]
    assert all(r["score"] < 0 for r in found.values())


def test_repeated_rows_and_missing_ids_are_scored_one_by_one(spark):
    schema = "doc_id long, text string, train boolean"
    rows = spark.createDataFrame([(1, "a b", True), (1, "a b", True), (None, "a", None)], schema)
    found = sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"]) for r in ngram_lm.score_documents(rows).collect())
    assert found == [(0, 2, 2, 6), (1, 3, 3, 6), (1, 3, 3, 6)]
    assert ngram_lm.score_documents(rows.limit(0)).count() == 0


def test_scores_equal_brute_force_for_any_number_of_shards(spark, monkeypatch):
    rng = np.random.default_rng(5)
    texts = [" ".join(["of the" if n % 3 else f"of w{n}" for n in rng.integers(0, 90, 20)]) for _ in range(40)]
    split = [[*text.split(), "\n"] for text in texts]
    train = [k % 4 > 0 for k in range(40)]
    ones = Counter(w for ws, t in zip(split, train, strict=True) if t for w in ws)
    twos = Counter(p for ws, t in zip(split, train, strict=True) if t for p in zip(["", *ws], ws, strict=False))
    total, kinds = Counter(), Counter(one for one, _ in twos)
    for (one, _), n in twos.items():
        total[one] += n

    def score(ws):
        alone = [(ones[w] + 0.1) / (ones.total() + 0.1 * (len(ones) + 1)) for w in ws]
        after = [max(twos[v, w] - 0.75, 0) / total[v] + 0.75 * kinds[v] / total[v] * p if total[v] else p
                 for v, w, p in zip(["", *ws], ws, alone, strict=False)]
        return math.log10((math.prod(alone) + math.prod(after)) / 2)

    rows = spark.createDataFrame(list(zip(range(40), texts, train, strict=True)), "doc_id long, text string, train boolean")
    for size in (1 << 20, 200):
        monkeypatch.setattr(ngram_lm, "SHARD_BYTES", size)
        found = {r["doc_id"]: r["score"] for r in ngram_lm.score_documents(rows).collect()}
        assert [found[k] for k in range(40)] == pytest.approx([score(ws) for ws in split])


def test_a_batch_sends_a_frequent_word_once():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["the " * 1000, "the the"], "train": [True, True]})
    rows = [r for part in ngram_lm._pack_batch(batch, 0, 1) for r in part.to_pylist() if r["level"] == ngram_lm.WORDS]
    assert len(rows) == 1 and len(rows[0]["keys"]) == 3 * 8
    assert sorted(np.frombuffer(rows[0]["counts"], np.uint16).tolist()) == [2, 2, 1002]
