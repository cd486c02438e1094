"""Operators on documents against plain versions of what they compute."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from tributary.llm import (
    byte_bpe, components, exact_dedup, lm_scores, ngram_join, presence, quality_rules, sentence_spans, source_mix,
    suffix_dedup, token_counts, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
KNOWN = {
    "exact": exact_dedup.exact_groups,
    "mix": source_mix.mix_sources,
    "bpe": lambda docs: byte_bpe.round_trip_digests(docs, RANKS),
    "tokens": lambda docs: token_counts.token_counts(docs, MODEL),
    "near": ngram_join.near_duplicate_groups,
    "sentences": sentence_spans.repeated_spans,
    "suffixes": suffix_dedup.repeated_passages,
    "language model": lambda docs: lm_scores.scored_documents(docs, "id % 5 = 1"),
    "quality": lambda docs: quality_rules.judged(docs, docs.select("doc_id")),
    "toxicity": lambda docs: toxicity.toxicity_scores(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int")), "id % 4 = 2"),
}


@pytest.mark.parametrize("name", KNOWN)
def test_empty_table_gives_no_rows(make_docs, name):
    assert KNOWN[name](make_docs([])).collect() == []


@pytest.mark.parametrize("name", [name for name in KNOWN if name not in ("sentences", "suffixes", "mix")])
def test_odd_rows_each_give_a_row(make_docs, odd_rows, name):
    found = KNOWN[name](make_docs(odd_rows)).collect()
    assert sorted(row.id for row in found) == sorted(i for i, _ in odd_rows)


def words_from(rnd, size, n):
    # Made-up words, so that any overlap between texts is planted.
    return [f"{rnd.choice('bcdfg')}{rnd.randrange(size)}" for _ in range(n)]


def test_exact_groups(make_docs, odd_rows):
    found = {row.id: row for row in exact_dedup.exact_groups(make_docs(odd_rows)).collect()}
    assert [found[i].keep_id for i in (1, 2, 3, 4, 5)] == [3, 3, 3, 5, 5]  # the longest original stays
    assert (found[3].group_size, found[5].group_size, found[4].kept, found[5].kept) == (3, 3, False, True)
    assert found[5].digest == hashlib.sha256(b"Onetwothree.").hexdigest()


def test_byte_bpe_equals_the_library(odd_rows):
    codec = byte_bpe.ByteBpe(byte_bpe.read_ranks(RANKS))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rnd = random.Random(1)
    texts = [text or "" for _, text in odd_rows] + ["".join(rnd.choice("the in\n\té'sl ll1 ") for _ in range(400)) for _ in range(20)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    assert [ids.tolist() for ids in codec.encode_all(texts)] == [codec.encode(text) for text in texts]
    assert [n for n, _, _ in codec.digests(texts)] == [len(codec.encode(text)) for text in texts]


def test_ids_give_the_texts_back(make_docs, odd_rows):
    encoded = byte_bpe.encoded_documents(make_docs(odd_rows), RANKS)
    expected = sorted((i, text or "") for i, text in odd_rows)
    assert sorted(map(tuple, byte_bpe.decoded_documents(encoded, RANKS).collect())) == expected
    digests = sorted((row.id, row.decoded_sha256) for row in encoded.collect())
    assert digests == sorted((i, hashlib.sha256(text.encode()).hexdigest()) for i, text in expected)


def test_token_counts_equal_the_library(odd_rows, monkeypatch):
    counter = token_counts.TokenCounter(token_counts.read_scores(MODEL))
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rnd = random.Random(2)
    texts = [text or "" for _, text in odd_rows] + ["".join(rnd.choice("the  in\n.1▁</s>é漢") for _ in range(200)) for _ in range(50)]
    for chunk in (1 << 16, 7):
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
        assert [counter.count(text) for text in texts] == [len(library.encode(text)) for text in texts]


def test_mix_meets_its_targets_and_reruns_agree(make_docs):
    rnd = random.Random(3)
    docs = make_docs([(i, " ".join(words_from(rnd, 50, rnd.randrange(400)))) for i in range(300)])
    rows = source_mix.mix_sources(docs).collect()
    taken, targets = collections.Counter(), {}
    for row in rows:
        taken[row.source] += row.taken
        targets[row.source] = row.target
        assert row.taken <= 3 * row.size
    assert all(abs(taken[source] - target) <= 70 for source, target in targets.items())
    assert abs(sum(targets.values()) - sum(row.size for row in rows)) < 1
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(5)).collect())


def test_mix_fills_every_slot_with_one_whole_block(make_docs):
    rnd = random.Random(4)
    docs = make_docs([(i, " ".join(words_from(rnd, 50, rnd.choice([0, 5, 90, 3000])))) for i in range(400)])
    found = source_mix.mixed_blocks(docs).collect()
    slots, taken, last = collections.defaultdict(list), collections.Counter(), collections.Counter()
    for row in found:
        slots[row.shard, row.slot].append((row.place, row.words, row.source))
        taken[row.id] += row.words
        last[row.id] = max(last[row.id], row.first_word + row.words)
    assert {shard for shard, _ in slots} == set(range(-(-len(slots) // source_mix.SHARD_SLOTS)))
    for parts in slots.values():
        assert len({source for _, _, source in parts}) == 1
        assert [place for place, _, _ in sorted(parts)] == [sum(w for p, w, _ in parts if p < place) for place, _, _ in sorted(parts)]
    short = [parts for parts in slots.values() if sum(words for _, words, _ in parts) != source_mix.BLOCK_WORDS]
    assert len(short) <= 3 * source_mix.MAX_REPEATS  # only a source's last block may be
    rows = source_mix.mix_sources(docs).collect()
    assert {row.id: row.taken for row in rows if row.taken} == dict(taken)
    assert all(last[row.id] <= row.size for row in rows)


def test_permutation_is_one_to_one(spark):
    found = spark.range(1000).select(source_mix.permuted(F.col("id"), F.lit(1000), F.lit(4)).alias("x"))
    assert sorted(row.x for row in found.collect()) == list(range(1000))


def test_near_duplicates_match_brute_force(make_docs):
    rnd = random.Random(4)
    texts = []
    for _ in range(25):
        base = words_from(rnd, 9000, rnd.choice([3, 5, 8, 30, 120]))
        for _ in range(rnd.randrange(1, 12)):
            copy = list(base)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = rnd.choice("xyz")
            texts.append(" ".join(copy))
    shingles = []
    for text in texts:
        words = WORD.findall(text.lower())
        shingles.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles):
                if 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = ngram_join.near_duplicate_groups(make_docs(list(enumerate(texts)))).collect()
    assert {row.id: (row.n_shingles, row.component_id) for row in found} == {
        i: (len(shingles[i]), root[i]) for i in range(len(texts))
    }


@pytest.mark.parametrize("tile", [3, 500])
def test_links_between_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE_SETS", tile)
    rnd = random.Random(16)
    base = [rnd.sample(range(1000 * i, 1000 * i + 60), 40) for i in range(5)]
    sets = [set(rnd.choice(base)) for _ in range(60)]
    for own in sets:
        for _ in range(rnd.randrange(9)):
            own.remove(rnd.choice(sorted(own)))
            own.add(rnd.randrange(10**6))
    # Every set is a group of its own at first.
    rows = spark.createDataFrame([(i, i, len(own), sorted(own)) for i, own in enumerate(sets)], "key long, root long, size long, grams array<long>")
    links = ngram_join._links_across_groups(rows)
    similar = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and 100 * len(a & b) >= 75 * len(a | b)]
    roots = lambda pairs: {(row.node, row.root) for row in components.components(pairs).collect()}
    assert roots(links) == roots(spark.createDataFrame(similar, "a long, b long"))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    found = {row.node: row.root for row in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("find", [sentence_spans.repeated_spans, suffix_dedup.repeated_passages])
def test_planted_passages_are_found_and_clean_texts_left_alone(make_docs, find):
    rnd = random.Random(5)
    sentence = lambda: " ".join(words_from(rnd, 10**6, 10)) + "."
    passage = " ".join(sentence() for _ in range(7))
    texts = [" ".join([*(sentence() for _ in range(5)), *([passage] if i % 3 == 0 else []), sentence()]) for i in range(12)]
    found = find(make_docs(list(enumerate(texts)))).collect()
    assert {row.id for row in found} == {3, 6, 9}
    assert all(texts[row.id].encode()[row.start:row.end].decode() == passage for row in found)


@pytest.mark.parametrize("different", [1, 5, 10**6])
def test_passages_without_sentence_ends_are_found(make_docs, different):
    rnd = random.Random(15)
    texts = []
    for i in range(60):
        own = [f"p{i}x{rnd.randrange(different)}" for _ in range(50)]
        texts += [" ".join(words_from(rnd, 10**6, rnd.randrange(5, 60)) + own + words_from(rnd, 10**6, 30)) for _ in range(2)]
    found = sentence_spans.repeated_spans(make_docs(list(enumerate(texts)))).collect()
    assert {(row.id, row.first_id) for row in found if row.id != row.first_id} >= {(i, i - 1) for i in range(1, 120, 2)}


@pytest.mark.parametrize("find", [sentence_spans.repeated_spans, suffix_dedup.repeated_passages])
def test_both_copies_within_a_later_text_are_found(make_docs, find):
    rnd = random.Random(9)
    sentence = lambda: " ".join(words_from(rnd, 10**6, 10)) + "."
    passage = " ".join(sentence() for _ in range(7))
    texts = [f"{sentence()} {passage} {sentence()}", f"{passage} {sentence()} {sentence()} {passage}"]
    found = find(make_docs(list(enumerate(texts)))).where("id = 1").collect()
    assert [texts[1].encode()[row.start:row.end].decode() for row in found] == [passage] * 2


def test_a_nearer_text_with_a_shorter_agreement_hides_no_passage(make_docs):
    rnd = random.Random(13)
    fresh = lambda n: words_from(rnd, 10**6, n)
    texts, passages = {}, {}
    for i in range(0, 60, 3):
        passage = fresh(40 + i // 6)
        texts[i] = " ".join(fresh(20) + passage + fresh(20))
        texts[i + 1] = " ".join(fresh(20) + passage[:39] + fresh(20) + passage[-39:] + fresh(20))
        texts[i + 2] = " ".join(fresh(20) + passage + fresh(20))
        passages[i + 2] = (i, " ".join(passage))
    found = suffix_dedup.repeated_passages(make_docs(list(texts.items()))).collect()
    assert {row.id: (row.first_id, texts[row.id][row.start:row.end]) for row in found} == passages


@pytest.mark.parametrize("partitions", [1, 7])
def test_sorted_suffixes_meet_the_text_before(spark, partitions):
    rnd = random.Random(10)
    # Every other suffix is the same, so that it fills several partitions.
    rows = sorted({(rnd.randrange(90), i, 5 if i % 2 else rnd.randrange(60), 1, 2) for i in range(400)})
    suffixes = spark.createDataFrame(rows, "id long, at long, block0 long, block1 long, block2 long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {(row.id, row.at): (row.other_id, row.other_at) for row in suffix_dedup._neighbours(suffixes).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {}
    for i, at, key, *_ in rows:
        earlier = [(other, place) for other, place, same, *_ in rows if same == key and other < i]
        if earlier:
            expected[i, at] = max(earlier)
    assert found == expected


def test_spans_are_cut_out(make_docs, spark):
    docs = make_docs([(1, "keep é cut keep"), (2, None)])
    spans = spark.createDataFrame([(1, 8, 12)], "id long, start long, end long")
    assert [row.text for row in sentence_spans.without_spans(docs, spans).orderBy("doc_id").collect()] == ["keep é keep", None]


def test_unigram_scores_are_exact(make_docs, monkeypatch):
    monkeypatch.setattr(lm_scores, "FREQUENT_WORDS", 20)  # most words take the join
    rnd = random.Random(6)
    texts = {i: " ".join(words_from(rnd, 40, rnd.randrange(60))) for i in range(80)}
    tokens = {i: [*text.split(), None] for i, text in texts.items()}
    train = collections.Counter(word for i, words in tokens.items() if i % 5 != 1 for word in words)
    size = train.total() + 0.5 * (len(train) + 1)
    for row in lm_scores.scored_documents(make_docs(list(texts.items())), "id % 5 = 1").collect():
        words = tokens[row.id]
        assert (row.n_tokens, row.n_known) == (len(words), sum(train[word] > 0 for word in words))
        assert math.isclose(row.base_score, sum(math.log10((train[word] + 0.5) / size) for word in words))
        assert row.score < 0


@pytest.mark.parametrize("bits", [1 << 15, 1 << 28])
def test_rare_pairs_count_whatever_the_filter_holds(make_docs, monkeypatch, bits):
    monkeypatch.setattr(lm_scores, "MAX_FILTER_BITS", bits)
    rnd = random.Random(12)
    texts = {i: words_from(rnd, 10**6, 60) for i in range(100) if i % 5 != 1}
    texts |= {i: texts[i - 1][:30] + words_from(rnd, 10**6, 5) for i in range(1, 100, 5)}
    tokens = {i: [None, *words, None] for i, words in texts.items()}
    train = [words for i, words in tokens.items() if i % 5 != 1]
    ones = collections.Counter(word for words in train for word in words[1:])
    twos = collections.Counter(pair for words in train for pair in zip(words, words[1:]))
    size = ones.total() + 0.5 * (len(ones) + 1)
    docs = make_docs([(i, " ".join(words)) for i, words in texts.items()])
    for row in lm_scores.scored_documents(docs, "id % 5 = 1").collect():
        expected = sum(
            math.log10(0.7 * twos[a, b] / max(ones[a], 1) + 0.3 * (ones[b] + 0.5) / size)
            for a, b in zip(tokens[row.id], tokens[row.id][1:])
        )
        # The filter rounds counts; a pair left out would cost over two units.
        assert abs(row.score - expected) < 1.5


def test_pairs_leave_a_full_filter_before_words(make_docs, monkeypatch):
    monkeypatch.setattr(lm_scores, "MAX_FILTER_BITS", 1 << 14)
    rnd = random.Random(13)
    docs = make_docs([(i, " ".join(words_from(rnd, 20, 100))) for i in range(300)])
    _, lowest = lm_scores.count_filter(lm_scores.gram_counts(docs.select("text")))
    assert lowest[1] == 1 and lowest[2] > 2


def test_scores_do_not_depend_on_the_slices_of_the_join(make_docs, monkeypatch):
    rnd = random.Random(15)
    docs = make_docs([(i, " ".join(words_from(rnd, 300, 60))) for i in range(60)])
    monkeypatch.setattr(lm_scores, "MAX_FILTER_BITS", 1 << 14)
    scores = []
    for tokens in (1 << 24, 500):
        monkeypatch.setattr(lm_scores, "SLICE_TOKENS", tokens)
        scores.append({row.id: row.score for row in lm_scores.scored_documents(docs, "id % 5 = 1").collect()})
    assert scores[0] == pytest.approx(scores[1])


def test_repeated_words_match_brute_force(make_docs):
    rnd = random.Random(7)
    texts = [" ".join(words_from(rnd, 3, rnd.randrange(90))) for _ in range(40)] + ["a a a a", "#1\n#1\n\n#1 |"]
    for row in quality_rules.text_measures(make_docs(list(enumerate(texts)))).collect():
        words = texts[row.id].split()
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))


def test_few_good_labels_turn_the_rules_on(make_docs):
    # Made-up texts: the last ones are full of symbols, as are too many good ones in the second table.
    rnd = random.Random(14)
    plain = lambda: " ".join(words_from(rnd, 10**6, 60))
    junk = lambda: plain().replace(" ", " #")
    for odd in (0, 25):
        docs = make_docs([(i, junk() if i < odd or i >= 250 else plain()) for i in range(270)])
        rows = quality_rules.judged(docs, docs.where("doc_id < 250").select("doc_id")).collect()
        assert {row.id for row in rows if not row.kept} == (set() if odd else set(range(250, 270)))


def test_binomial_chance(spark):
    exact = sum(math.comb(500, i) * 0.02**i * 0.98 ** (500 - i) for i in range(5))
    chance = spark.range(1).select(quality_rules._chance_of_so_few(F.lit(4), F.lit(500), 0.02)).first()[0]
    assert math.isclose(chance, exact, rel_tol=1e-9)


def test_toxicity_gradients():
    rnd = random.Random(17)
    texts = pa.array([" ".join(words_from(rnd, 9, 40)) for _ in range(3)])
    words = toxicity.hashed_words(texts)
    network = toxicity.Network(np.unique(words.hashes)[::2], np.zeros(len(np.unique(words.hashes)[::2]), np.float32))
    network.p = {name: value.astype(float) for name, value in network.p.items()}
    windows = toxicity.Windows(texts, network.vocabulary)
    labels = np.arange(len(windows.index)) % 2

    def loss():
        chance = toxicity._sigmoid(network.logits(network._inputs(windows), windows.index))
        return -np.log(np.where(labels == 1, chance, 1 - chance)).mean()

    for name, slope in network._gradients(windows, windows.index, labels).items():
        for at in rnd.sample(range(slope.size), min(slope.size, 12)):
            value = network.p[name].flat[at]
            if name == "words" and at < toxicity.WORD_SIZE:
                continue  # the vector of unknown words is not trained
            around = []
            for step in (0.01, -0.01):
                network.p[name].flat[at] = value + step
                around.append(loss())
            network.p[name].flat[at] = value
            assert math.isclose((around[0] - around[1]) / 0.02, slope.flat[at], abs_tol=1e-4, rel_tol=0.02), (name, at)


def test_toxicity_generalises(make_docs):
    # Made-up texts: two invented words stand for insults.
    rnd = random.Random(8)
    texts = []
    for i in range(400):
        words = words_from(rnd, 60, 60)
        if i % 4 == 0:
            words[rnd.randrange(60)] = rnd.choice(["zorg", "blarf"])
        texts.append((i, " ".join(words)))
    docs = make_docs(texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int"))
    held_out = [row for row in toxicity.toxicity_scores(docs, labels, "crc32(cast(id AS string)) % 4 = 2").collect() if row.held_out]
    assert all(zlib.crc32(str(row.id).encode()) % 4 == 2 for row in held_out)
    assert sum((row.score >= 0.3) == (row.id % 4 == 0) for row in held_out) >= 0.95 * len(held_out)


def test_a_single_link_among_many_holders_of_a_passage_is_found(make_docs):
    # Made-up texts that all share a long passage; only the last two are similar enough.
    rnd = random.Random(11)
    passage = words_from(rnd, 10**6, 60)
    texts = [" ".join(passage + words_from(rnd, 10**6, rnd.randrange(24, 40))) for _ in range(400)]
    extra = words_from(rnd, 10**6, 30)
    texts += [" ".join(passage + extra), " ".join(passage + extra[:22] + words_from(rnd, 10**6, 5))]
    found = {row.id: row.component_id for row in ngram_join.near_duplicate_groups(make_docs(list(enumerate(texts)))).collect()}
    assert found == {**{i: i for i in range(401)}, 401: 400}


def test_filter_lets_pass_what_entered_and_little_else(spark):
    hashes = np.random.default_rng(18).integers(-(2**63), 2**63 - 1, 20_000)
    bits = presence.presence_bits(spark.createDataFrame(pa.table({"span": hashes[:10_000]})), "span")
    assert presence.may_hold(bits, hashes[:10_000]).all()
    assert presence.may_hold(bits, hashes[10_000:]).sum() < 20
    assert not presence.presence_bits(spark.createDataFrame([], "span long"), "span").any()


def test_repeated_sentences_match_brute_force(make_docs):
    rnd = random.Random(19)
    # Made-up sentences of 10 words, few enough that many runs of them repeat.
    pool = [" ".join(words_from(rnd, 10**6, 10)) + "." for _ in range(12)]
    texts = [[rnd.choice(pool) for _ in range(rnd.randrange(1, 7))] for _ in range(40)] + [[]]
    places = collections.defaultdict(list)
    for i, sentences in enumerate(texts):
        for at in range(len(sentences) - 1):
            places[tuple(sentences[at: at + 2])].append((i, at))
    expected = {(i, at + k) for held in places.values() for i, at in held[1:] for k in (0, 1)}
    docs = make_docs([(i, " ".join(sentences)) for i, sentences in enumerate(texts)] + [(99, None)])
    found = set()
    for row in sentence_spans.repeated_spans(docs).collect():
        ends = list(itertools.accumulate(len(sentence) + 1 for sentence in texts[row.id]))
        found |= {(row.id, at) for at, end in enumerate(ends) if row.start < end - 1 and row.end > end - 1 - len(texts[row.id][at])}
    assert found == expected


def test_repeated_passages_match_brute_force(make_docs):
    rnd = random.Random(20)
    pool = [words_from(rnd, 10**6, rnd.randrange(15, 35)) for _ in range(10)]
    texts = [sum((rnd.choice(pool) for _ in range(rnd.randrange(6))), []) for _ in range(40)]
    texts += [texts[3], [*texts[4]], texts[3][:39]]  # whole copies, and one too short to count
    expected, earlier = set(), set()
    for i, words in enumerate(texts):
        for at in range(len(words) - 39):
            if tuple(words[at: at + 40]) in earlier:
                expected |= {(i, at + k) for k in range(40)}
        earlier |= {tuple(words[at: at + 40]) for at in range(len(words) - 39)}
    found = set()
    for row in suffix_dedup.repeated_passages(make_docs([(i, " ".join(words)) for i, words in enumerate(texts)] + [(99, None)])).collect():
        begins = itertools.accumulate((len(word) + 1 for word in texts[row.id]), initial=0)
        found |= {(row.id, at) for at, begin in enumerate(begins) if row.start <= begin < row.end}
    assert found == expected
