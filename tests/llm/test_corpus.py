"""Each operation against a plain version of it on small made-up documents."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from switchboard.llm import exact_dedup, fingerprints, jaccard, lengths, mixing, packing, pages, quality, repeats, secrets
from switchboard.llm.tokens import Encoder
from switchboard.llm.words import mix

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(VOCABULARY), Encoder(VOCABULARY)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t'a1é.,s日 　🙂Z-"), max_size=5))
def test_token_ids_equal_those_of_the_tokenizer(reference, some):
    ids, offsets = reference[1].encode(pa.array(some, pa.string()))
    assert [ids[offsets[i]:offsets[i + 1]].tolist() for i in range(len(some))] == [
        reference[0].encode(t, add_special_tokens=False).ids for t in some]


def test_exact_copies(corpus, texts):
    rows = {r.doc_id: r for r in exact_dedup.exact_copies(corpus).collect()}
    for i, t in texts.items():
        same = [j for j, other in texts.items() if other == t]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
        assert rows[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    left = exact_dedup.drop_exact_copies(corpus)
    assert left.columns == corpus.columns and {r.doc_id for r in left.collect()} == {i for i in texts if rows[i].kept}


def test_one_row_of_each_text_stays_without_or_with_repeated_keys(spark):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, "b"), (None, "b"), (2, "c"), (None, "d")]
    left = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in left) == [("a", None), ("b", 1), ("c", 2), ("d", None)]


def test_near_duplicates(corpus, texts):
    def shingles(t, n=4):
        w = words(t.translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(corpus, words=4, percent=85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_in_a_crowd_around_the_limit(spark):
    # Many edits of one text: some similar to each other, some to none, all sharing signatures.
    pick = random.Random(5)
    rows = []
    for i in range(300):
        w = [f"w{k}" for k in range(90)]
        for k in pick.sample(range(90), pick.randint(1, 5)):
            w[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(w)))
    sets = [{tuple(t.split()[k:k + 4]) for k in range(87)} for _, t in rows]
    group = list(range(300))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 10 < len(set(group)) < 290
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, words=4, percent=85).collect()}
    assert found == dict(enumerate(group))


def test_unlike_texts_around_a_common_passage_are_ruled_out_before_their_sets_are_read(spark):
    passage = " ".join(f"common{k}" for k in range(200))
    docs = spark.createDataFrame([(i, passage + " " + " ".join(f"own{i}x{k}" for k in range(200))) for i in range(12)], "id long, text string")
    sets = jaccard._sets(docs, 4, 85, True).cache()
    assert not jaccard._meetings(sets).isEmpty()
    pairs, _ = jaccard._candidates(sets, 85)
    assert pairs.isEmpty()


def test_similar_small_sets_always_share_a_signature():
    pick = np.random.default_rng(7)

    def signatures(elements):
        return set(found.of(elements, np.append(np.uint64(0), np.cumsum(mix(elements), dtype=np.uint64))).tolist())

    found = jaccard.Signatures(80)
    for _ in range(8000):
        some = pick.integers(0, 1 << 64, 5, np.uint64)
        assert signatures(np.sort(some)) & signatures(np.sort(some[:4]))


def test_repeated_passages(corpus, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        w = words(t)
        gone = set()
        for k in range(len(w) - 19):
            if (run := tuple(w[k:k + 20])) in seen:
                gone |= set(range(k, k + 20))
            seen.add(run)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.drop_repeats(corpus).collect()} == want


def test_packing_cuts_only_long_documents_and_leaves_no_gaps(corpus, texts):
    rows = packing.pack_documents(corpus, VOCABULARY, size=256).collect()
    assert {r.doc_id for r in rows} == set(texts)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_sequences_follow_the_mixed_order(spark):
    pick = random.Random(3)
    rows = [(i, "word " * pick.randint(1, 60), "ab"[i % 4 == 0]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.in_mixed_order(docs, mixing.flattened_weights(docs)).cache()
    place = {r.doc_id: k for k, r in enumerate(mixed.orderBy("mixed_position").collect())}
    packed = packing.pack_documents(mixed, VOCABULARY, size=64, order="mixed_position", group_pieces=200).collect()
    assert {r.doc_id for r in packed} == set(place)
    groups, sequences = {}, {}
    for r in packed:
        groups.setdefault(r.sequence_id >> 32, []).append(place[r.doc_id])
        sequences.setdefault(r.sequence_id, []).append((-r.length, place[r.doc_id]))
    ordered = [groups[g] for g in sorted(groups)]
    assert len(ordered) >= 8 and all(max(a) < min(b) for a, b in zip(ordered, ordered[1:], strict=False))
    longest = [min(sequences[s])[1] for s in sorted(sequences)]
    assert longest == sorted(longest)


def test_length_histogram_answers_limits(corpus, texts, reference):
    sizes = [len(reference[0].encode(t, add_special_tokens=False).ids) for t in texts.values()]
    for r in lengths.context_limits(lengths.length_histogram(corpus, VOCABULARY)).collect():
        assert r.documents_within == sum(s <= r.length for s in sizes)
        assert r.tokens_kept == sum(min(s, r.length) for s in sizes)


def test_mixing_stays_within_one_block_of_the_weights(spark):
    docs = spark.createDataFrame([(i, "abc"[min(2, i % 6)]) for i in range(3000)], "doc_id long, source string")
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, weight double")
    rows = mixing.mix(docs, weights, block=5).collect()
    assert len({r.position for r in rows}) == 3000
    slots = {r.slot: r.source for r in rows}
    count = {"a": 0, "b": 0, "c": 0}
    for slot in range(150):
        count[slots[slot]] += 1
        assert all(abs(count[s] - w * (slot + 1)) < 1 for s, w in (("a", 0.5), ("b", 0.3), ("c", 0.2)))


def test_mixing_keeps_to_the_given_weights_with_many_small_sources(spark):
    sizes = [4000] + [3] * 1500
    docs = spark.createDataFrame([(i * 10_000 + k, i) for i, n in enumerate(sizes) for k in range(n)], "doc_id long, source long")
    weights = {r.source: r.weight for r in mixing.flattened_weights(docs).collect()}
    rows = mixing.mix(docs, mixing.flattened_weights(docs), block=1).collect()
    assert len({r.position for r in rows}) == len(docs.collect()) == len(rows)
    total = sum(weights.values())
    for r in rows:  # before its slot a source has had r.block blocks, after it one more
        share = weights[r.source] / total
        assert abs(r.block - share * r.slot) < 1 + 1e-9 and abs(r.block + 1 - share * (r.slot + 1)) < 1 + 1e-9


def test_mixing_keeps_rows_without_a_key_and_repeated_ones(spark):
    rows = [(None, "a", "x"), (None, "b", "x"), (1, "c", None), (1, "c", None), (2, "d", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.in_mixed_order(docs, mixing.flattened_weights(docs)).collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.source) for r in found))) == sorted(map(str, rows))


def test_fingerprints_ignore_the_order_of_paragraphs():
    some = pa.array(["a b c\nd e\n", "\nd e\na b c", "a b c\nd e", None, ""])
    identity, likeness = fingerprints.fingerprints(some)
    assert (identity[0] == identity[1]).all() and (likeness[0] == likeness[1]).all()
    assert (identity[0] != identity[2]).any() and (identity[3] == identity[4]).all()
    assert fingerprints.likeness_of(likeness[:1], likeness[1:2]) == 1.0


def test_likeness_of_very_repetitive_texts():
    line = "the same line\n"
    likeness = fingerprints.fingerprints(pa.array([line * 40_000, line * 30_000 + "another end of it\n" * 10_000]))[1]
    assert fingerprints.likeness_of(likeness[:1], likeness[1:])[0] > 0.8


def test_edits_take_from_the_next_document(corpus, texts):
    order = sorted(texts)
    for r in fingerprints.edited_fingerprints(corpus).collect():
        own, following = texts[r.doc_id], texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        edited = own[:len(own) - len(own) // 4] + following[:len(own) // 4]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())


def test_secrets_follow_constants():
    # Credentials made up for the test.
    text = 'k = "q7Xw92LmPz4RtB8v"\ndb_password = k\ncolour = "q7Xw92"\napi_key: abcdefabcdef12345678'
    found = [(secrets.KINDS[k], text[a:b]) for a, b, k in secrets.spans_of(text)]
    assert ("named", "q7Xw92LmPz4RtB8v") in found and ("assign", "api_key: abcdefabcdef12345678") in found
    assert secrets.spans_of("The token was nice: we had a password, too.") == []


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p>One\n two<br>"
            "<p>Three</article><div class='ad'>Buy</div><footer>End</footer></body></html>")
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page.replace("Three", "Four")), (3, None, None), (4, "x", "")]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Title & more\n\nOne two\n\nThree", 2: "Title & more\n\nOne two\n\nFour", 3: "", 4: ""}


def test_secrets_by_the_kind_of_name():
    # Keys and passwords made up for the test.
    pick = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    for name in ("private_key", "encryption_key", "access_key", "signature", "auth", "pwd"):
        for size in (24, 32, 44, 88):
            some = ["".join(pick.choices(letters, k=size)) for _ in range(200)]
            assert sum(bool(secrets.named_literals(f'{name} = "{x}"')) for x in some) >= 196, (name, size)
    assert secrets.named_literals('pwd = "qzkxvjwmpfyt"')
    for plain in ("user_account_id", "getUserById", "application/json", "required", "Content-Type", "config.yaml", "user_id_map",
                  "com.example.app.Main", "2024-01-15", "1234567890", "self.next_token", "os.environ", "primaryKeyName"):
        assert not secrets.named_literals(f'cache_key = "{plain}"'), plain
        assert not secrets.named_literals(f"sort_key: {plain}"), plain


def test_secrets_follow_constants_defined_later():
    # A password made up for the test.
    text = 'password = first\nfirst = second\nsecond = "q7Xw92LmPz4RtB8v"\na = b\nb = a'
    assert [text[a:b] for a, b in secrets.named_literals(text)] == ["q7Xw92LmPz4RtB8v"]


def texts_of(spark, some):
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(some)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_main_text_keeps_articles_whose_containers_have_telling_names(spark):
    some = ["<body class='has-sidebar'><p>One two three</p></body>", "<main class='with-nav'><p>Four five six</p></main>",
            "<body><article class='category-social social'><p>Seven eight</p></article></body>",
            "<body><form class='widget'><div><p>Nine ten eleven</p></div></form></body>"]
    assert texts_of(spark, some) == ["One two three", "Four five six", "Seven eight", "Nine ten eleven"]


def test_main_text_leaves_out_what_the_template_repeats(spark):
    page = ("<html><body class='postid-{0}'><div class='c1' id='entry-{0}'><p>Story {0} " + "goes on and on " * 20 + "</p>"
            "<div class='c7'>Sign up for our letter</div></div><div class='c2'>Latest: item {0}</div></body></html>")
    assert texts_of(spark, [page.format(i) for i in range(12)]) == [f"Story {i} " + " ".join(["goes on and on"] * 20) for i in range(12)]


def test_main_text_is_the_same_for_large_and_small_hosts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    expected = sorted(map(tuple, pages.main_text(rows, largest=0).collect()))
    assert len(expected) == rows.count() and any(text for _, _, text in expected)
    for largest in (1, 1000):
        assert sorted(map(tuple, pages.main_text(rows, largest=largest).collect())) == expected


def test_quality_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)


def test_empty_tables(corpus):
    none = corpus.where("doc_id < 0")
    assert exact_dedup.exact_copies(none).isEmpty() and exact_dedup.drop_exact_copies(none).isEmpty()
    assert fingerprints.edited_fingerprints(none).isEmpty() and repeats.drop_repeats(none).isEmpty()
    assert packing.pack_documents(none, VOCABULARY).isEmpty() and jaccard.near_duplicates(none).isEmpty()
    assert mixing.mix(none, mixing.flattened_weights(none)).isEmpty()
    assert quality.score(none, quality.fit(none, none.selectExpr("doc_id", "1 AS quality"))).isEmpty()
